"""Jobs over a delivery: a folder with ``daily_price/``, ``categories.csv`` and the products.

The products are ``products/*.csv``, or else one ``products.csv``. Each job reads the folder named
by ``delivery``. Without one it first lays the archived delivery in the ``source_files`` table out
as a folder. Delivered files are never changed.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import delivery as delivered
from pricetide.operators.cleaning import validate_lines, clean_categories
from pricetide.operators.frames import union_all
from pricetide.operators.headline import HEADLINE_SCHEMA, headline_series
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_delivery_manifest
from pricetide.plans.outputs import (
    log,
    output_folder,
    output_path,
    report,
    save_series,
    warn_about_weights,
    write_with_metrics,
)
from pricetide.session import run_concurrently
from pricetide.sources.csv_tables import register_external_table, write_clean_csv
from pricetide.sources.delivery import (
    CATEGORY_FILE,
    PRICE_FILES,
    PRODUCT_LAYOUTS,
    REJECTED_STATUSES,
    filter_data_lines,
    detect_product_layout,
    read_delivery_files,
    read_products,
    rejected_files,
)
from pricetide.sources.files import compute_fingerprint, list_files, unpack_files
from pricetide.sources.storage import materialize, observe_metrics, read_parquet
from pricetide.sources.tables import scan_table, scan_whole_files
from pricetide.sources.transcoding import transcode_to_utf8
from pricetide.sources.versions import Version, VersionedFolder
from pricetide.streaming.ingest import FileIngestJob

PUBLISHED_SCHEMAS = {
    "prices": delivered.DELIVERED_PRICES_SCHEMA,
    "products": "product_id string, category_id string, name string",
    "categories": (
        "category_id string, name string, weight decimal(8,4), hierarchy int, parent bigint"
    ),
}
ALL_FILE_KINDS = (PRICE_FILES, CATEGORY_FILE, *PRODUCT_LAYOUTS)
INGEST_RUNS = 3


def _log_rejected_files(version: Version, files: int) -> None:
    version.notes["rejected_files"] = files
    if files:
        log.warning(
            "%s: left out %d files with a bad encoding or header", version.path, files
        )


def clean_price_files(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Clean the raw GBK price files into one UTF-8 table and record the rejected files."""
    files_df = load_delivery_manifest(spark, data_dir, delivery, PRICE_FILES)
    lines_df = materialize(
        validate_lines(read_delivery_files(files_df, PRICE_FILES)), "price-lines"
    )
    prices_df = delivered.select_delivered_prices(lines_df).select(
        delivered.PRICE_COLUMNS
    )
    rejected_df = rejected_files(lines_df).drop("file_bytes")
    with output_folder(spark, output, "clean_price_files").new_version() as version:
        row_count, rejected_count = run_concurrently(
            spark,
            partial(write_clean_csv, prices_df, f"{version.path}/prices"),
            partial(write_clean_csv, rejected_df, f"{version.path}/rejected_files"),
        )
        report(version, rows=row_count)
        _log_rejected_files(version, rejected_count)
    return prices_df


def clean_category_file(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fill missing values in the GBK category file with -1 and write the result as UTF-8."""
    files_df = load_delivery_manifest(spark, data_dir, delivery, CATEGORY_FILE)
    categories_df = clean_categories(
        filter_data_lines(read_delivery_files(files_df, CATEGORY_FILE))
    )
    with output_folder(spark, output, "clean_categories").new_version() as version:
        report(version, rows=write_clean_csv(categories_df, version.path))
    return categories_df


def transcode_files(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Transcode every valid GBK file to UTF-8 and return a manifest of sizes and checksums."""
    files_df = load_delivery_manifest(spark, data_dir, delivery)
    with output_folder(spark, output, "utf8_files").new_version() as version:
        manifest_df = transcode_to_utf8(files_df, f"{version.path}/files")
        manifest_df.write.parquet(f"{version.path}/manifest")
    log.info("%s: saved files, manifest", version.path)
    return read_parquet(spark, manifest_df.schema, [f"{version.path}/manifest"])


def _read_delivery_files(files: DataFrame) -> dict[str, DataFrame]:
    return {
        "prices": validate_lines(read_delivery_files(files, PRICE_FILES)),
        "products": read_products(files),
        "categories": read_delivery_files(files, CATEGORY_FILE),
    }


def _build_clean_tables(
    prices: DataFrame, products: DataFrame, categories: DataFrame
) -> dict[str, DataFrame]:
    """Build the clean price, product and category tables from their source file lines."""
    return {
        "prices": delivered.select_delivered_prices(prices),
        "products": filter_data_lines(products).select(
            "product_id", "category_id", "name"
        ),
        "categories": clean_categories(filter_data_lines(categories)),
    }


def _write_tables(files: DataFrame, version: Version) -> None:
    """Clean a delivery and write its three tables as UTF-8 CSV."""
    rejected_count = F.count_if(F.col("status").isin(*REJECTED_STATUSES))
    line_dfs = {}
    observations = {}
    for name, df in _read_delivery_files(files).items():
        line_dfs[name], observations[name] = observe_metrics(df, files=rejected_count)
    tables = _build_clean_tables(**line_dfs)
    write_tasks = (
        partial(write_clean_csv, tables[name], f"{version.path}/{name}")
        for name in tables
    )
    report(
        version,
        **dict(
            zip(tables, run_concurrently(files.sparkSession, *write_tasks), strict=True)
        ),
    )
    _log_rejected_files(
        version, sum(observation.get["files"] for observation in observations.values())
    )


def _register_tables(
    spark: SparkSession, version: Version, prefix: str
) -> dict[str, DataFrame]:
    return {
        name: register_external_table(
            spark, prefix + name, schema, f"{version.path}/{name}"
        )
        for name, schema in PUBLISHED_SCHEMAS.items()
    }


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    table_prefix: str = "published_",
    output: str | None = None,
) -> DataFrame:
    """Publish a delivery's prices, products and categories as SQL tables, and reconcile them.

    The tables switch to the new version only after all three have been written.
    """
    with output_folder(spark, output, "published_tables").new_version() as version:
        _write_tables(
            load_delivery_manifest(spark, data_dir, delivery, *ALL_FILE_KINDS), version
        )
    return delivered.reconcile_by_category(
        **_register_tables(spark, version, table_prefix)
    )


def reconcile_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    base_date: date = INDEX_PERIOD.start,
    output: str | None = None,
) -> DataFrame:
    """Report each delivered product's index eligibility, with the reason for any exclusion.

    Rejected files are saved with the result, and lines without a valid product ID are counted.
    """
    files_df = load_delivery_manifest(spark, data_dir, delivery, *ALL_FILE_KINDS)
    if not detect_product_layout(files_df):
        raise FileNotFoundError(
            "the delivery has neither products/*.csv nor products.csv"
        )
    line_dfs = _read_delivery_files(files_df)
    materialized_dfs = run_concurrently(
        spark, *(partial(materialize, line_dfs[name], name) for name in line_dfs)
    )
    statuses_df = delivered.compute_product_statuses(
        **_build_clean_tables(*materialized_dfs), base_date=base_date
    )
    null_id_count = F.expr(
        "coalesce(sum(IF(product_id IS NULL, listings + price_rows, 0)), 0)"
    )
    with output_folder(spark, output, "delivery_check").new_version() as version:
        saved_df = write_with_metrics(
            statuses_df, version, "products", lines_without_id=null_id_count
        )
        rejected_df = union_all(map(rejected_files, materialized_dfs))
        _log_rejected_files(
            version, write_clean_csv(rejected_df, f"{version.path}/rejected_files")
        )
    return saved_df.filter("product_id IS NOT NULL")


def files_to_index(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    period: Period = INDEX_PERIOD,
    table_prefix: str = "delivery_",
    output: str | None = None,
) -> DataFrame:
    """Publish raw files as tables, then compute and save the fixed-base, link and chained series.

    Stages are checkpointed under a fingerprint of the input files, so a rerun with the same
    ``output`` resumes after the last completed stage unless the delivery has changed. Raises
    ``ValueError`` if the delivery has prices but no products.
    """
    if delivery:
        files_df = load_delivery_manifest(spark, data_dir, delivery, *ALL_FILE_KINDS)
        fingerprint = compute_fingerprint(files_df, "location", "length", "modified")
    else:
        fingerprint = compute_fingerprint(
            scan_table(spark, data_dir, "source_files"), "file_path", "file_bytes"
        )
    output_root = f"{output_path(spark, output, 'files_to_index')}/{fingerprint}"

    def write_delivery_tables(version: Version) -> None:
        manifest_df = (
            files_df
            if delivery
            else load_delivery_manifest(spark, data_dir, None, *ALL_FILE_KINDS)
        )
        _write_tables(manifest_df, version)
        if not version.notes["prices"]:
            log.warning("the delivery has no valid price, so no day gets a value")
        elif not version.notes["products"]:
            raise ValueError(
                "the delivery has no product in products/*.csv or products.csv"
            )

    tables_version = VersionedFolder(spark, f"{output_root}/tables").write_once(
        write_delivery_tables
    )
    tables = _register_tables(spark, tables_version, table_prefix)

    def write_indices(version: Version) -> None:
        daily_df, products_df, leaves_df = delivered.prepare_index_inputs(**tables)
        warn_about_weights(leaves_df)
        headline_series(daily_df, products_df, leaves_df, period).write.parquet(
            version.path
        )

    period_dir = f"{output_root}/{period.start}_{period.end}"
    indices_version = VersionedFolder(spark, f"{period_dir}/indices").write_once(
        write_indices
    )
    series_df = read_parquet(spark, HEADLINE_SCHEMA, [indices_version.path])
    VersionedFolder(spark, f"{period_dir}/series").write_once(
        partial(
            save_series,
            series_df,
            fixed="fixed_cpi",
            links="link",
            chained="chained_cpi",
        )
    )
    return series_df


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    runs: int = INGEST_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Ingest each new price file exactly once and return the ledger of all files.

    If ``delivery`` is omitted, the archived files are replayed in arrival order over ``runs`` runs.
    """
    output_root = output_path(spark, output, "file_ingest")
    ingest_job = FileIngestJob(spark, output_root)
    if delivery:
        ingest_job.run(list_files(spark, delivery))
        return ingest_job.ledger()

    files_df = scan_whole_files(spark, data_dir, "source_files")
    arrival_micros = F.unix_micros("arrived_at")
    percentiles = [(run + 1) / runs for run in range(runs)]
    cutoffs = (
        files_df.select(F.percentile_approx(arrival_micros, percentiles)).first()[0]
        or []
    )
    for cutoff in sorted(set(cutoffs)):
        unpack_files(files_df.filter(arrival_micros <= cutoff), f"{output_root}/inbox")
        ingest_job.run(list_files(spark, f"{output_root}/inbox", unpacked=True))
        files_df = files_df.filter(arrival_micros > cutoff)
    return ingest_job.ledger()
