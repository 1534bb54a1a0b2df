"""Storage layout for job output and state."""

from dataclasses import dataclass

from furrow.sinks.ledger import Ledger


@dataclass(frozen=True)
class Warehouse:
    """The datasets and ledgers of one feed under one root. All job state lives here. Run one job on it at a time."""

    root: str

    @property
    def ingested(self) -> str:
        """Path to the complete rows of accepted files, stored by batch."""
        return f"{self.root}/ingested"

    @property
    def cleaned(self) -> str:
        """Path to deduplicated, outlier-corrected readings, stored by batch."""
        return f"{self.root}/cleaned"

    @property
    def transformed(self) -> str:
        """Path to cleaned and enriched readings, stored by batch and sorted by sensor and timestamp."""
        return f"{self.root}/transformed"

    @property
    def findings(self) -> str:
        """Path to the Parquet table of quality report findings."""
        return f"{self.root}/quality_findings"

    @property
    def summaries(self) -> str:
        """Path to quality counts per series and day, used to build the report without rescanning readings."""
        return f"{self.root}/quality_summaries"

    @property
    def report(self) -> str:
        """Path to the folder containing the quality report CSV."""
        return f"{self.root}/quality_report"

    @property
    def consolidated(self) -> str:
        """Path to the unpartitioned published dataset."""
        return f"{self.root}/consolidated"

    @property
    def partitioned(self) -> str:
        """Path to the published dataset partitioned by date and sensor."""
        return f"{self.root}/partitioned"

    @property
    def ingest_ledger(self) -> Ledger:
        """Ledger of each file's ingest status and the high-water mark after each run."""
        return Ledger(
            f"{self.root}/ingest_ledger",
            "missing_columns string, total_records long, unique_sensors long, min_time string, max_time string, "
            "mark string",
        )

    @property
    def transform_ledger(self) -> Ledger:
        """Ledger of each batch's transform status and a hash of the settings used."""
        return Ledger(
            f"{self.root}/transform_ledger",
            "raw_rows long, cleaned_rows long, settings string",
        )

    @property
    def load_ledger(self) -> Ledger:
        """Ledger of the batches loaded or skipped by standalone runs of the publish job."""
        return Ledger(f"{self.root}/load_ledger", "records long")
