"""Run the billing report job from settings to saved files, and build an inventory of those files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.responses import fails
from salesflow.functions.text import (
    is_non_empty,
    or_default,
    sanitize_file_name,
    normalize_setting,
)
from salesflow.functions.times import format_file_timestamp
from salesflow.operators.groups import with_group_values
from salesflow.plans.billing.answers import (
    FILE_ID_MEMBERS,
    pivot_step_responses,
    with_download,
    with_first_member,
)
from salesflow.plans.billing.periods import with_latest_period
from salesflow.plans.billing.polls import decide_reports, parse_polls
from salesflow.sources.files import scan_files, shard_name, write_files
from salesflow.sources.folders import Folder, scratch
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table

# Report run settings and their defaults.
DEFAULT_SETTINGS = {
    "billing_group": "ML",
    "document_type": "BILL",
    "report_format": "CSV",
}

_MAX_FILE_NAME_BYTES = 255


def with_default_settings(runs: DataFrame) -> DataFrame:
    """Apply the default settings and add ``set_up``, which is true if no resulting setting is empty."""
    settings = {
        name: normalize_setting(name, default)
        for name, default in DEFAULT_SETTINGS.items()
    }
    is_configured = ~F.array_contains(F.array(*settings), "")
    return runs.withColumns(settings).withColumn("set_up", is_configured)


def report_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's outcome (its first unsuccessful step, or ``saved``) and the values resolved so far."""
    step_responses = (
        pivot_step_responses(responses, "periods", "create", "download", "link")
        .transform(with_latest_period, "periods.body")
        .transform(with_first_member, "file_id", "create.body", FILE_ID_MEMBERS)
        .transform(with_download)
    )
    poll_outcomes = decide_reports(parse_polls(responses)).withColumnRenamed(
        "outcome", "wait"
    )
    period_error = (
        F.when(~F.col("set_up"), "bad_settings")
        .when(fails("periods.http_status"), "periods_failed")
        .when(F.isnull("period_key"), "no_period")
    )
    file_id_error = F.when(~is_non_empty("file_id"), "no_file_id")
    create_error = F.when(fails("create.http_status"), "create_failed").otherwise(
        file_id_error
    )
    not_ready_reason = F.nullif(F.coalesce("wait", F.lit("pending")), F.lit("ready"))
    download_error = F.when(F.isnull("file"), F.col("download_outcome"))
    return (
        with_default_settings(runs)
        .join(step_responses, "report_id", "left")
        .join(poll_outcomes, "report_id", "left")
        .select(
            "report_id",
            "seller_id",
            *DEFAULT_SETTINGS,
            F.coalesce(
                period_error,
                create_error,
                not_ready_reason,
                download_error,
                F.lit("saved"),
            ).alias("outcome"),
            F.when(period_error.isNull(), F.col("period_key")).alias("period_key"),
            F.when(
                period_error.isNull() & create_error.isNull(), F.col("file_id")
            ).alias("file_id"),
            "file.response_id",
        )
    )


def with_file_name(downloads: DataFrame) -> DataFrame:
    """Normalize each report's ``content_type`` and add its ``extension`` and ``file_name``."""
    content_type = F.col("content_type")
    requested_format = F.col("report_format")
    extension = (
        F.when(
            content_type.rlike("spreadsheet|xlsx") | (requested_format == "XLSX"),
            "xlsx",
        )
        .when(content_type.rlike("csv|text/plain") | (requested_format == "CSV"), "csv")
        .otherwise("bin")
    )
    name_parts = (
        "billing_group",
        "document_type",
        "period_key",
        "file_id",
        format_file_timestamp("received_at"),
    )
    file_name = F.format_string(
        "sales_report_%s_%s_%s_%s_%s.%s", *name_parts, "extension"
    )
    return (
        downloads.withColumn(
            "content_type", F.lower(or_default(content_type, "unknown"))
        )
        .withColumn("extension", extension)
        .withColumn("file_name", sanitize_file_name(file_name))
    )


def report_path() -> Column:
    """Build the file path for a manifest row: ``<shard>/<report_id>/<file_name>``.

    The subfolder prevents collisions between runs with the same file name. File systems limit names to 255
    bytes, so longer ones are truncated from the left at a character boundary, keeping the timestamp and extension.
    """
    name_bytes = F.col("file_name").cast("binary")
    tail_bytes = F.substring(
        name_bytes,
        -F.least(F.length(name_bytes), F.lit(_MAX_FILE_NAME_BYTES)),
        _MAX_FILE_NAME_BYTES,
    )
    truncated_name = F.ltrim(
        F.make_valid_utf8(tail_bytes.cast("string")), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return F.concat_ws("/", shard_name("report_id"), "report_id", truncated_name)


def write_report_files(
    outcomes: DataFrame, responses: DataFrame, folder: Folder
) -> DataFrame:
    """Write each report to its ``report_path`` and return the manifest."""
    downloads = (
        responses.where(F.col("step").isin("download", "link") & ~fails("http_status"))
        .select("response_id", "received_at", "content_type", "file_bytes")
        .dropDuplicates(["response_id"])
    )
    files = (
        outcomes.where("outcome = 'saved'")
        .join(downloads, "response_id")
        .transform(with_file_name)
        .select(
            "report_id",
            "seller_id",
            "period_key",
            "file_name",
            "extension",
            "content_type",
            report_path().alias("path"),
            F.coalesce("file_bytes", F.lit(b"")).alias("content"),
        )
    )
    return write_files(files, folder)


def publish_reports(store: Store, runs: DataFrame, responses: DataFrame) -> Store:
    """Write the files to the store's ``report_files`` folder, then publish the manifest and outcomes."""
    with scratch(store.spark) as materialize:
        outcomes = materialize(report_outcomes(runs, responses))
        manifest = materialize(
            write_report_files(outcomes, responses, store.root / "report_files")
        )
        outcomes_with_size = outcomes.join(
            manifest.select("report_id", "size_bytes"), "report_id", "left"
        )
        return store.publish(
            {
                "report_manifest": manifest,
                "report_outcomes": outcomes_with_size.drop("response_id"),
            }
        )


def _run_reports(spark: SparkSession, data_dir: str, out_dir: str | None) -> Store:
    runs = read_table(spark, data_dir, "report_runs")
    responses = read_table(spark, data_dir, "report_responses")
    return publish_reports(Store(spark, out_dir), runs, responses)


def billing_report_fetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process each report run's settings, period, create, poll and download steps, and return its outcome."""
    return _run_reports(spark, data_dir, out_dir).read("report_outcomes")


def billing_report_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each downloaded report under a sanitized name and return the file manifest."""
    return _run_reports(spark, data_dir, out_dir).read("report_manifest").drop("path")


def export_downloads(responses: DataFrame, folder: Folder) -> int:
    """Write every file in the response log to ``<shard>/<response_id>.bin`` and return the file count."""
    path = F.format_string("%s/%d.bin", shard_name("response_id"), "response_id")
    files = (
        responses.where("file_bytes IS NOT NULL")
        .dropDuplicates(["response_id"])
        .select(path.alias("path"), F.col("file_bytes").alias("content"))
    )
    return write_files(files, folder).count()


def report_folder_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Build an inventory of report files, with sizes and checksums to identify empty and duplicate files.

    If ``report_dir`` is not given, the downloads in the response log are first exported to a new folder.
    """
    store = Store(spark, out_dir)
    folder = Folder(spark, report_dir) if report_dir else store.root.fresh("downloads")
    if not report_dir:
        export_downloads(read_table(spark, data_dir, "report_responses"), folder)
    with scratch(spark) as materialize:
        files = with_group_values(
            materialize(scan_files(folder)), ["digest"], "path", copies=F.count("*")
        )
        store.publish({"report_stock": files})
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return store.read("report_stock").select(
        file_name, "size_bytes", "digest", "copies"
    )
