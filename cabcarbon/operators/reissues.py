"""Apply corrected revisions of monthly files and compute the changes between revisions.

Reissued records are raw trips with a ``file_id`` and a ``revision``. Each revision is a full
snapshot of its file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULTS, CleaningLimits
from cabcarbon.functions.numeric import sum_where
from cabcarbon.operators.cleaning import is_valid
from cabcarbon.operators.frames import stack
from cabcarbon.operators.joins import join_lookup
from cabcarbon.schemas import TRIP_KEY
from cabcarbon.session import materialize

FILE_KEY = ["cab_color", "file_id"]
VERSION_KEY = [*FILE_KEY, "revision"]

# The revision of a file that was never reissued.
ORIGINAL_REVISION = 0


def latest_revisions(reissued: DataFrame) -> DataFrame:
    """Return the highest ``revision`` of each file."""
    return reissued.groupBy(*FILE_KEY).agg(F.max("revision").alias("revision"))


def newer_revisions(reissued: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each file's latest revision, unless it or a later one has already been applied."""
    current = latest_revisions(applied).withColumnRenamed("revision", "applied")
    is_newer = F.isnull("applied") | (F.col("revision") > F.col("applied"))
    return (
        latest_revisions(reissued)
        .join(current, FILE_KEY, "left")
        .filter(is_newer)
        .select(*VERSION_KEY)
    )


def replace_files(
    raw: DataFrame, reissued: DataFrame, versions: DataFrame
) -> DataFrame:
    """Replace raw records with those of the given file versions, appending any new files."""
    unchanged = join_lookup(raw, versions.select(*FILE_KEY), FILE_KEY, "left_anti")
    replacements = join_lookup(reissued, versions, VERSION_KEY, "left_semi")
    return stack([unchanged, replacements]).select(*raw.columns)


def revision_changes(
    raw: DataFrame, reissued: DataFrame, limits: CleaningLimits = DEFAULTS.limits
) -> DataFrame:
    """Count each revision's kept, added and removed clean trips, and its added and removed miles.

    Each revision is compared with the previous one, and the first with the original file. Every
    record is tagged with the one or two comparisons it belongs to, so a single aggregation
    deduplicates the records and matches old against new for all comparisons.
    """
    previous = F.lag("revision").over(Window.partitionBy(*FILE_KEY).orderBy("revision"))
    history = materialize(
        reissued.select(*VERSION_KEY).distinct().withColumn("previous", previous)
    )

    originals = raw.filter(is_valid(limits)).select(*TRIP_KEY, "file_id")
    revised = reissued.filter(is_valid(limits)).select(*TRIP_KEY, "file_id", "revision")
    superseded = revised.withColumnRenamed("revision", "previous")
    baseline = join_lookup(
        originals, history.filter(F.isnull("previous")), FILE_KEY
    ).unionByName(join_lookup(superseded, history, [*FILE_KEY, "previous"]))
    tagged = stack(
        [
            baseline.withColumn("was", F.lit(True)),
            revised.withColumn("now", F.lit(True)),
        ]
    )

    is_added = F.isnull("was")
    is_removed = F.isnull("now")
    miles = F.col("trip_distance")
    changes = (
        tagged.groupBy(*TRIP_KEY, "file_id", "revision")
        .agg(F.max("was").alias("was"), F.max("now").alias("now"))
        .groupBy(*VERSION_KEY)
        .agg(
            F.count_if(~is_added & ~is_removed).alias("kept_trips"),
            F.count_if(is_added).alias("added_trips"),
            F.count_if(is_removed).alias("removed_trips"),
            sum_where(is_added, miles).alias("added_miles"),
            sum_where(is_removed, miles).alias("removed_miles"),
        )
    )
    return history.select(*VERSION_KEY).join(changes, VERSION_KEY, "left").fillna(0)
