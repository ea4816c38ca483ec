"""Write reports as CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from travel_mart.sources.files import Location

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

log = logging.getLogger(__name__)


def write_report(
    report_df: DataFrame, order: Sequence[Column | str], target: Location
) -> DataFrame:
    """Write a report as a single sorted CSV file with a header, and return the sorted DataFrame.

    The write runs in a single task, so ``report_df`` must come from stored aggregates of bounded
    size, such as one row per country, weekday and season. The target is replaced atomically, so
    readers never see a partial file.
    """
    sorted_df = report_df.coalesce(1).sortWithinPartitions(*order)
    with target.parent.draft_folder() as temp_dir:
        output_dir = temp_dir / "report"
        sorted_df.write.options(**CSV_OPTIONS).csv(output_dir.uri)
        (file_name,) = [name for name in output_dir.names() if name.endswith(".csv")]
        (output_dir / file_name).move_over(target)
    log.info("%s: published", target)
    return sorted_df
