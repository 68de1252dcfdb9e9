"""A resumable pipeline with processing, report merging, chart data and holiday analysis stages."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import (
    MissingInput,
    exists,
    resolve_job_dir,
    read_text_file,
    write_text_file,
)
from hazeline.frames import union_all
from hazeline.functions.localtime import LOCAL_ZONE, REPORT_YEAR
from hazeline.functions.sql import to_columns
from hazeline.operators.holidays import ANALYSIS_PERIOD, HOLIDAY_PERIOD, Period
from hazeline.plans.charts.datasets import write_charts
from hazeline.plans.models.holidays import analyse_holiday
from hazeline.plans.processing.files import process_files
from hazeline.plans.reports.merged import merge_reports
from hazeline.rules import STANDARD_LIMITS, Limits
from hazeline.session import map_concurrently
from hazeline.sources.exports import ROLLUP_FILES, read_rollup, write_table
from hazeline.sources.files import compute_fingerprint
from hazeline.sources.json_reports import read_report_folder
from hazeline.sources.raw_csv import resolve_downloads_path, read_downloads

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Configuration that determines a run's output."""

    input_dir: str
    year: int = REPORT_YEAR
    zone: str = LOCAL_ZONE
    limits: Limits = STANDARD_LIMITS
    holiday: Period = HOLIDAY_PERIOD
    analysis: Period = ANALYSIS_PERIOD


class StagedRun:
    """A multi-stage pipeline run. Stages exchange data only through files under `folder`, so each can run alone."""

    def __init__(self, spark: SparkSession, folder: str, settings: RunSettings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._rollups: dict[str, DataFrame] = {}

    def _written(self, stage: str, subdir: str) -> str:
        path = f"{self.folder}/{subdir}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            raise MissingInput(stage, path)
        return path

    def _downloads(self) -> str:
        path = resolve_downloads_path(self.spark, self.settings.input_dir)
        if not exists(self.spark, path):
            raise MissingInput("process", path)
        return path

    def _rollup(self, stage: str, grain: str) -> DataFrame:
        """Return an exported rollup. All three are cached so that their many files are listed and parsed only once."""

        def load_rollup(name: str) -> DataFrame:
            self._written(stage, f"processed/{name}")
            return read_rollup(self.spark, f"{self.folder}/processed", name)

        if not self._rollups:
            self._rollups = dict(
                zip(
                    ROLLUP_FILES,
                    map_concurrently(self.spark, load_rollup, ROLLUP_FILES),
                )
            )
        return self._rollups[grain]

    def process(self) -> None:
        """Process the downloads into rollups and JSON reports under `processed`."""
        self._downloads()
        self._rollups.clear()
        files = read_downloads(self.spark, self.settings.input_dir)
        process_files(
            files,
            f"{self.folder}/processed",
            self.settings.year,
            self.settings.zone,
            self.settings.limits,
        )

    def report(self) -> None:
        """Merge the exported JSON reports into one report per station under `report`."""
        files = read_report_folder(
            self.spark, self._written("report", "processed/reports")
        )
        write_table(
            merge_reports(files, f"{self.folder}/report"), f"{self.folder}/report/rows"
        )

    def chart(self) -> None:
        """Build the chart datasets from the daily and monthly rollups and write them to `charts`."""
        write_charts(
            self._rollup("chart", "daily"),
            self._rollup("chart", "monthly"),
            f"{self.folder}/charts",
        )

    def analyse(self) -> None:
        """Estimate the holiday effect from the daily rollup and write the results to `analysis`."""
        analysis_dir = f"{self.folder}/analysis"
        daily = self._rollup("analyse", "daily")
        write_table(
            analyse_holiday(
                daily, analysis_dir, self.settings.holiday, self.settings.analysis
            ),
            f"{analysis_dir}/effects",
        )

    def run(self, resume: bool = True) -> list[str]:
        """Run the stages in order and return the names of those that were executed.

        `progress.json` records each completed stage. It is ignored if the settings or the input files have changed.
        """
        progress_path = f"{self.folder}/progress.json"
        inputs = asdict(self.settings) | {
            "downloads": compute_fingerprint(self.spark, self._downloads())
        }
        stages = [self.process, self.report, self.chart, self.analyse]
        stage_names = [stage.__name__ for stage in stages]
        progress_states = [
            json.dumps(
                {"inputs": inputs, "finished": stage_names[:count]},
                indent=2,
                default=str,
            )
            for count in range(len(stages) + 1)
        ]
        saved_state = read_text_file(self.spark, progress_path)
        num_completed = (
            progress_states.index(saved_state)
            if resume and saved_state in progress_states
            else 0
        )
        if num_completed:
            log.info(
                "Skipping the finished stages: %s",
                ", ".join(stage_names[:num_completed]),
            )
        else:
            write_text_file(self.spark, progress_path, progress_states[0])
        for stage, state in zip(
            stages[num_completed:], progress_states[num_completed + 1 :]
        ):
            log.info("Running stage %s in %s", stage.__name__, self.folder)
            stage()
            write_text_file(self.spark, progress_path, state)
        return stage_names[num_completed:]

    def overview(self) -> DataFrame:
        """Return output row counts, rule violation counts and holiday analysis results per station."""
        rollups = (
            self._rollup("overview", grain).selectExpr(
                "station_id", f"'{grain}' AS kind"
            )
            for grain in ROLLUP_FILES
        )
        report = self.spark.read.parquet(self._written("overview", "report/rows"))
        effects = self.spark.read.parquet(self._written("overview", "analysis/effects"))
        return (
            union_all([*rollups, report.select("station_id", "kind", "hit_count")])
            .groupBy("station_id")
            .agg(
                *to_columns(
                    *(
                        f"count_if(kind = '{grain}') AS {grain}_rows"
                        for grain in ROLLUP_FILES
                    ),
                    "count_if(kind IN ('summary', 'impact')) AS report_rows",
                    "sum(hit_count) FILTER (WHERE kind = 'summary') AS rule_hits",
                )
            )
            .join(
                effects.select(
                    "station_id", "rain_coefficient", "mae", "holiday_effect"
                ),
                "station_id",
                "left",
            )
        )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
    holiday: Period = HOLIDAY_PERIOD,
    analysis: Period = ANALYSIS_PERIOD,
    resume: bool = True,
) -> DataFrame:
    """Run processing, report merging, chart data and holiday analysis in order, starting from the downloads.

    A rerun with the same `output_dir` resumes after the last completed stage. Returns one row per station with output
    counts and analysis results.
    """
    settings = RunSettings(data_dir, year, zone, limits, holiday, analysis)
    pipeline = StagedRun(
        spark, resolve_job_dir(spark, output_dir, "run_all_stages"), settings
    )
    pipeline.run(resume)
    return pipeline.overview()
