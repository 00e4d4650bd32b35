"""Cleanup of the pipeline's intermediate tables in the shared directory."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

import corpus_pipeline
from cabcarbon.llm.recipe import read_table


class RecordingStage:
    """Pass-through stage that records the input files of each call."""

    def __init__(self):
        self.inputs = []

    def __call__(self, spark, docs, sf_dir):
        self.inputs.append(
            [Path(unquote(urlparse(uri).path)) for uri in docs.inputFiles()]
        )
        return docs

    def inputs_left(self):
        return [any(file.exists() for file in files) for files in self.inputs]


def test_successful_run_keeps_only_source_and_result(spark, small_dir, monkeypatch):
    stage = RecordingStage()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", stage)] * 3)
    result = corpus_pipeline.run(spark, small_dir)
    assert stage.inputs_left() == [True, False, False]
    assert result.count() == read_table(spark, small_dir, "documents").count()


def test_failed_run_deletes_intermediate_tables(spark, small_dir, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        raise RuntimeError("stopped")

    stage = RecordingStage()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("watch", stage)] * 2 + [("fail", failing_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, small_dir)
    assert stage.inputs_left() == [True, False]
