"""Stage markers that distinguish complete output from partially written or stale output."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from cabcarbon.sources.filesystem import FileSystem

MARKER_FILE = "_stage.json"


class StageNotReadyError(RuntimeError):
    """Raised when a required stage is missing, partially written or stale."""


class Stage:
    """A job's output directory, with a commit marker that is written after the data.

    The marker versions the data and records its inputs: the versions of all upstream stages, and
    the ``recipe``, a config fingerprint that changes whenever the relevant settings do.
    Concurrent writes to a stage are not supported.
    """

    def __init__(
        self,
        storage: FileSystem,
        path: str,
        fleets: Sequence[str],
        upstream: Sequence["Stage"] = (),
        recipe: str = "",
    ) -> None:
        self.path = path
        self.name = path.rpartition("/")[2]
        self._storage = storage
        self._marker = f"{path}/{MARKER_FILE}"
        self._fleets = list(fleets)
        self._upstream = upstream
        self._recipe = recipe

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def is_finished(self) -> bool:
        return "version" in self._state()

    def holds(self, fleet: str) -> bool:
        """Return whether the stage is complete for a fleet, even if the fleet has no rows."""
        state = self._state()
        return "version" in state and fleet in state["fleets"]

    def has_same_inputs(self) -> bool:
        """Return whether the recorded inputs match the current ones, regardless of completion."""
        return self._state().get("inputs") == self._inputs()

    def is_current(self) -> bool:
        """Return whether the stage is complete for all fleets and nothing upstream has changed."""
        stages = [self, *[stage for stage in self._upstream if stage.exists()]]
        return all(stage._is_in_step() for stage in stages)

    def require_finished(self) -> None:
        if not self.is_finished():
            raise StageNotReadyError(f"{self.path} is missing or half written")

    @contextmanager
    def rebuilding(self, fleets: Sequence[str] | None = None) -> Iterator[None]:
        """Wrap a full rebuild. The stage is incomplete until the block succeeds."""
        if self.exists():
            self._save({})
        yield
        self.finish(fleets)

    @contextmanager
    def updating(self, job: str, only_appending: bool = False) -> Iterator[str]:
        """Wrap an incremental update and yield the pending version.

        If the update is interrupted, only the same job or a full rebuild can complete the stage,
        since no other job knows which data was being modified.
        """
        if self.exists() and not self.can_be_updated_by(job):
            raise StageNotReadyError(
                f"{self.path} is half written or outdated; rebuild it first"
            )
        state = self._state()
        pending = state.get("coming") or _next_version(
            only_appending and state.get("version")
        )
        self.begin(job, coming=pending)
        yield pending
        self.finish(by=job, version=pending)

    @contextmanager
    def rearranging(self) -> Iterator[None]:
        """Wrap a rewrite that only changes the file layout, then restore the previous version."""
        state = self._state()
        previous = state.get("before", state)
        self._save(
            {"job": "rearranging", "inputs": previous["inputs"], "before": previous}
        )
        yield
        self._save(previous)

    def is_half_rearranged(self) -> bool:
        return "before" in self._state()

    def can_be_updated_by(self, job: str) -> bool:
        """Return whether the stage is current, or the job was interrupted and nothing ran since."""
        state = self._state()
        if state.get("job") != job:
            return self.is_current()
        changed = {
            key
            for key, value in self._inputs().items()
            if value != state["inputs"].get(key)
        }
        return changed <= {
            stage.name for stage in self._upstream if stage._last_writer() == job
        }

    def begin(self, job: str, **metadata: str | int) -> None:
        """Mark the stage as in progress for a job."""
        self._save({"job": job, "inputs": self._inputs()} | metadata)

    def finish(
        self, fleets: Sequence[str] | None = None, **metadata: str | int
    ) -> None:
        """Mark the stage as complete for the given fleets (all fleets by default)."""
        completed = self._fleets if fleets is None else list(fleets)
        self._save(
            {"version": _next_version(), "fleets": completed, "inputs": self._inputs()}
            | metadata
        )

    def note(self, key: str) -> str | int | None:
        """Return a marker value: the last job's metadata, or a complete stage's ``version``."""
        return self._state().get(key)

    def _last_writer(self) -> str | None:
        state = self._state()
        return state.get("job") or state.get("by")

    def _is_in_step(self) -> bool:
        state = self._state()
        is_complete = "version" in state and state["fleets"] == self._fleets
        return is_complete and state["inputs"] == self._inputs()

    def _inputs(self) -> dict[str, str | None]:
        versions = {
            stage.name: stage._state().get("version") for stage in self._upstream
        }
        return {"recipe": self._recipe} | versions

    def _state(self) -> dict:
        return self._storage.read_note(self._marker)

    def _save(self, state: dict) -> None:
        self._storage.write_note(self._marker, state)


def appends_between(from_version: str, to_version: str) -> list[str] | None:
    """Return versions in ``(from_version, to_version]``, or None if any was not append-only."""
    (lineage, _, start), (to_lineage, _, end) = from_version.partition(
        "+"
    ), to_version.partition("+")
    if lineage != to_lineage:
        return None
    return [
        f"{lineage}+{seq_no + 1}" for seq_no in range(int(start or 0), int(end or 0))
    ]


def _next_version(base_version: str | None = None) -> str:
    lineage, _, seq_no = (base_version or uuid.uuid4().hex).partition("+")
    return f"{lineage}+{int(seq_no or 0) + 1}"
