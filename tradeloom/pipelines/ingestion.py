"""Ingest trade API responses as flat records, in a single batch or in resumable incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.plans.workspace import scratch_tables
from tradeloom.sinks.datasets import WriteResult, read_dataset, save, save_by_year
from tradeloom.sources.chunks import (
    parse_chunk_lines,
    extract_chunk_records,
    ragged_lines,
)
from tradeloom.sources.filesystem import Location
from tradeloom.sources.responses import (
    RECORD_FIELDS,
    Field,
    deduplicate_responses,
    flatten_records,
    build_flat_schema,
    parse_responses,
    get_rejected_responses,
)


def save_responses(
    responses: DataFrame,
    records_path: str,
    rejects_path: str,
    fields: Sequence[Field] = RECORD_FIELDS,
) -> tuple[WriteResult, WriteResult]:
    """Parse deduplicated responses once. Write records by request year, and responses without records separately."""
    rejected_body = F.when(F.col("outcome") != "ok", F.col("body"))
    with scratch_tables(responses.sparkSession) as store:
        parsed = store(
            parse_responses(responses, fields).withColumn("body", rejected_body)
        )
        records_result = save_by_year(
            flatten_records(parsed, fields), records_path, year="request_year"
        )
        return records_result, save(get_rejected_responses(parsed), rejects_path)


def save_chunks(
    chunks: DataFrame, records_path: str, malformed_path: str
) -> tuple[WriteResult, WriteResult]:
    """Parse downloaded CSV files once. Write their records to one table and malformed lines to another."""
    with scratch_tables(chunks.sparkSession) as store:
        lines = store(parse_chunk_lines(chunks))
        return save(extract_chunk_records(lines), records_path), save(
            ragged_lines(lines), malformed_path
        )


class YearlyRecordStore:
    """Flat records partitioned by request year, where a year is committed only once it has a completion marker.

    Markers are written after the data. Partial output from an interrupted run is never read, and is
    overwritten when the year is reloaded.
    """

    def __init__(self, responses: DataFrame, path: str) -> None:
        self._responses = responses
        self._path = path
        self._markers = Location(responses.sparkSession, f"{path}/_finished")

    def finished_years(self) -> list[int]:
        return sorted(
            int(name) for name in self._markers.names() if not name.startswith(".")
        )

    def open_years(self) -> list[int]:
        """Return the years that have responses but no completion marker."""
        pending = self._responses.filter(
            ~F.col("request_year").isin(self.finished_years())
        )
        return sorted(
            year for (year,) in pending.select("request_year").distinct().collect()
        )

    def load(self, max_years: int | None = None) -> list[int]:
        """Load the earliest ``max_years`` pending years (all by default) and return those still pending."""
        pending_years = self.open_years()
        batch_years = pending_years[:max_years]
        if batch_years:
            responses = deduplicate_responses(
                self._responses.filter(F.col("request_year").isin(batch_years))
            )
            save_by_year(
                flatten_records(parse_responses(responses)),
                self._path,
                year="request_year",
            )
            for year in batch_years:
                self._markers.publish(str(year))
        return pending_years[len(batch_years) :]

    def read(self) -> DataFrame:
        """Read the records for all completed years."""
        records = read_dataset(
            self._responses.sparkSession, self._path, build_flat_schema()
        )
        return records.filter(F.col("request_year").isin(self.finished_years()))
