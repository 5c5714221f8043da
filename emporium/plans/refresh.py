"""The daily refresh: exports to raw tables, staging, checks, order lines,
marts, checks, publish.

Steps run in order and a failure stops every later step. New order lines
and marts are written to pending folders, checked there, and only then
published together, so a failed check leaves the previously published
tables exactly as they were, and a job stopped at any point leaves no
partly written table visible. Rerunning after a stop simply runs again:
raw loads replace, models are rebuilt from the raw tables, nothing is
appended twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import schemas
from emporium.operators import enrich, marts, quality
from emporium.operators.quality import QualityGateError
from emporium.operators.staging import Staged, staging_view_sql
from emporium.session import new_run_folder
from emporium.sources import exports
from emporium.sources.tables import DataFrames, read_parquet
from emporium.sources.warehouse import Warehouse

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"

STEPS = ("load", "stage", "check_staging", "order_lines", "marts", "check_marts", "publish")

StepHook = Callable[[str], None]


def _noop(step: str) -> None:
    return None


# Loading


@dataclass
class LoadReport:
    """Rows loaded per raw table, and expected exports that were missing."""

    rows: list[tuple[str, int]]
    missing: list[str] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "table_name string, row_count bigint")


def ingest_exports(
    spark: SparkSession,
    export_folder: str,
    warehouse: Warehouse,
    mode: str = "replace",
    keys: Mapping[str, Sequence[str]] | None = None,
    staged: bool = False,
    staging_dir: str | None = None,
    expected: Sequence[str] | Mapping[str, str] = schemas.EXPECTED_EXPORTS,
    infer_types: bool = False,
    multi_line: bool | Collection[str] = True,
    parallelism: int = 8,
    load_id: str | None = None,
) -> LoadReport:
    """Load each chosen export into the raw table named after it, or the one
    that ``expected`` maps its file name to. ``multi_line`` names the tables
    whose quoted fields may hold line breaks (True: any may); the others are
    each read by many tasks.

    Values are read as text (or typed by inference over the whole file when
    ``infer_types``); ``mode`` and per-table merge ``keys`` are as in
    ``Warehouse.write``. An append with a ``load_id`` adds each table once,
    however often the load is restarted. Row counts come from the writes themselves. Up to
    ``parallelism`` files load at once; each table's load is independent."""
    selection = exports.select_source_files(spark, export_folder, expected)
    if staged and not staging_dir:
        raise ValueError("a staged load needs a staging location")

    parts: dict[str, list[str]] = {}
    for name, path in selection.paths():
        parts.setdefault(name, []).append(path)

    def load(name: str, path: list[str]) -> tuple[str, int]:
        breaks = multi_line if isinstance(multi_line, bool) else name in multi_line
        read = exports.read_export_typed if infer_types else exports.read_export_csv
        table = read(spark, path, breaks)
        result = warehouse.write(
            RAW, name, table, mode=mode, keys=(keys or {}).get(name), staged=staged, staging_dir=staging_dir, segment=load_id
        )
        return name, result.rows

    warehouse.ensure_database(RAW)
    rows = run_concurrently([lambda n=name, p=path: load(n, p) for name, path in parts.items()], parallelism)
    return LoadReport(rows, selection.missing)


def load_delivery(
    spark: SparkSession,
    folder: str,
    files: Mapping[str, str],
    warehouse: Warehouse,
    multi_line: bool | Collection[str] = (schemas.RAW_REVIEWS,),
) -> tuple[LoadReport, DataFrame]:
    """Load a delivery whose files carry the exporter's own names, and write the
    order lines built from it.

    ``files`` says which raw table each file (its name without ``.csv``) feeds;
    several may be parts of one table, each with a header of its own. Other files
    in ``folder`` are left alone, and listed ones that did not come are reported
    as missing. Returns that report and the order lines."""
    report = ingest_exports(spark, folder, warehouse, expected=files, multi_line=multi_line)
    raw = {name: warehouse.read(RAW, name) for name in schemas.MODEL_INPUTS}
    warehouse.write(INTERMEDIATE, "order_lines", enrich.order_lines(Staged.from_source(DataFrames(raw))))
    return report, warehouse.read(INTERMEDIATE, "order_lines")


def run_concurrently(tasks: Sequence[Callable[[], object]], parallelism: int) -> list:
    """Run independent Spark actions from a thread pool and return their
    results in order. Each export file is parsed by a single task (a
    multi-line CSV file cannot be split), so loading files one after another
    would leave all but one executor core idle; concurrent jobs fill the
    cluster. The first failure is raised once every task has finished."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures)
        return [future.result() for future in futures]


# Staging views


def attach_raw_folder(warehouse: Warehouse, folder: str, names: Sequence[str] = schemas.MODEL_INPUTS) -> None:
    """Register raw tables kept outside the warehouse, as
    ``<folder>/<name>.parquet``, as the warehouse's raw tables."""
    for name in names:
        warehouse.register_location(RAW, name, f"{folder.rstrip('/')}/{name}.parquet")


def publish_staging_views(spark: SparkSession, warehouse: Warehouse) -> dict[str, str]:
    """Create or replace the eight staging views over the raw catalog
    tables. Returns {model name: qualified view name}."""
    db = warehouse.database(STAGING)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    views = {}
    for raw_name, model in schemas.STAGING_NAMES.items():
        view = f"{db}.{model}"
        sql = staging_view_sql(raw_name, warehouse.qualified_name(RAW, raw_name))
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
        views[model] = view
    return views


def staged_from_views(spark: SparkSession, views: Mapping[str, str]) -> Staged:
    t = {model: spark.table(view) for model, view in views.items()}
    return Staged(
        orders=t["stg_orders"],
        items=t["stg_order_items"],
        payments=t["stg_order_payments"],
        reviews=t["stg_reviews"],
        customers=t["stg_customers"],
        products=t["stg_products"],
        sellers=t["stg_sellers"],
        categories=t["stg_category_translation"],
    )


def view_row_counts(spark: SparkSession, views: Mapping[str, str]) -> DataFrame:
    """(view_name, row_count) for each staging view, in one job."""
    frames = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("view_name"), "row_count"
        )
        for model, view in views.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Models


def _rule_name(table: str, column: str, rule: str) -> str:
    return f"{rule}:{table}.{column}"


@dataclass
class BuildResult:
    """Status of every model and check of one build, and the rows of each
    published table."""

    statuses: list[tuple[str, str]]
    published: dict[str, int]
    report: list = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return all(status != "fail" for _, status in self.statuses) and bool(self.published)

    def status_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.statuses, "name string, status string")

    def published_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.published.items()), "table_name string, row_count bigint")


def build_models(
    spark: SparkSession,
    warehouse: Warehouse,
    run_id: str | None = None,
    on_step: StepHook = _noop,
) -> BuildResult:
    """Staging views, staging checks, order lines, marts, mart checks and
    publish, over the warehouse's current raw tables. Never raises on a
    failed check: the result says what failed and what was skipped, and
    nothing is published unless every check passed."""
    run_id = run_id or uuid.uuid4().hex[:12]
    statuses: dict[str, str] = {name: "skipped" for name in schemas.MODEL_NAMES}
    for table, column, rule in (*schemas.STAGING_RULES, *schemas.MART_RULES):
        statuses[_rule_name(table, column, rule)] = "skipped"

    def result(published: dict[str, int], report: list) -> BuildResult:
        return BuildResult(list(statuses.items()), published, report)

    views = publish_staging_views(spark, warehouse)
    for model in views:
        statuses[model] = "pass"
    on_step("stage")

    staged = staged_from_views(spark, views)
    staging_rows = quality.rule_report(staged.by_model_name(), schemas.STAGING_RULES).collect()
    for row in staging_rows:
        statuses[_rule_name(row.table_name, row.column_name, row.rule)] = "fail" if row.failures else "pass"
    if any(row.failures for row in staging_rows):
        return result({}, staging_rows)
    on_step("check_staging")

    pending: dict[tuple[str, str], str] = {}
    counters = {}
    try:
        lines = enrich.order_lines(staged)
        path, counter = warehouse.write_pending(INTERMEDIATE, "order_lines", lines, run_id)
        pending[(INTERMEDIATE, "order_lines")] = path
        counters["order_lines"] = counter
        statuses["order_lines"] = "pass"
        on_step("order_lines")

        written_lines = read_parquet(spark, path)
        built = {
            "daily_sales": marts.daily_sales(written_lines),
            "seller_performance": marts.seller_performance(written_lines),
            "state_sales": marts.state_sales(written_lines),
        }
        mart_frames = {}
        written = run_concurrently(
            [lambda f=frame, n=name: warehouse.write_pending(MARTS, n, f, run_id) for name, frame in built.items()],
            len(built),
        )
        for name, (path, counter) in zip(built, written):
            pending[(MARTS, name)] = path
            counters[name] = counter
            mart_frames[name] = read_parquet(spark, path)
            statuses[name] = "pass"
        on_step("marts")

        mart_rows = quality.rule_report(mart_frames, schemas.MART_RULES).collect()
        for row in mart_rows:
            statuses[_rule_name(row.table_name, row.column_name, row.rule)] = (
                "fail" if row.failures else "pass"
            )
        if any(row.failures for row in mart_rows):
            for path in pending.values():
                warehouse.discard(path)
            return result({}, staging_rows + mart_rows)
        on_step("check_marts")

        published = {}
        for (layer, name), path in list(pending.items()):
            warehouse.publish(layer, name, path)
            del pending[(layer, name)]
            published[name] = int(counters[name].get["rows"])
        on_step("publish")
        return result(published, staging_rows + mart_rows)
    except BaseException:
        for path in pending.values():
            warehouse.discard(path)
        raise


# The whole job


@dataclass
class RefreshResult:
    load: LoadReport
    build: BuildResult

    def summary(self, spark: SparkSession) -> DataFrame:
        """(table_name, row_count) of the published order lines and marts."""
        return self.build.published_frame(spark)


def refresh(
    spark: SparkSession,
    export_folder: str,
    warehouse: Warehouse,
    mode: str = "replace",
    keys: Mapping[str, Sequence[str]] | None = None,
    staged: bool = False,
    staging_dir: str | None = None,
    on_step: StepHook = _noop,
    infer_types: bool = False,
    load_id: str | None = None,
    expected: Sequence[str] | Mapping[str, str] = schemas.EXPECTED_EXPORTS,
    multi_line: bool | Collection[str] = True,
) -> RefreshResult:
    """Load the exports (as text, or typed by whole-file inference with
    ``infer_types``), then build, check and publish the models. Raises
    QualityGateError (carrying the failed rules) when any of the sixteen
    checks fails; previously published tables then stay as they were. Give
    each export a ``load_id`` to restart an append safely. ``expected`` and
    ``multi_line`` are as in ``ingest_exports``."""
    run_id = uuid.uuid4().hex[:12]
    load = ingest_exports(
        spark, export_folder, warehouse, mode, keys, staged, staging_dir, expected, infer_types, multi_line, load_id=load_id
    )
    on_step("load")
    build = build_models(spark, warehouse, run_id, on_step)
    if not build.ok:
        failed = [row for row in build.report if row.failures]
        raise QualityGateError(failed)
    return RefreshResult(load, build)


def transform_build(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build staging views, order lines and marts from raw tables already
    stored as ``<raw_dir>/<name>.parquet``, running all sixteen checks.
    Returns (name, status) for the 12 models and 16 checks."""
    warehouse = Warehouse(spark, warehouse_root or new_run_folder(spark, "transform"))
    attach_raw_folder(warehouse, raw_dir)
    return build_models(spark, warehouse).status_frame(spark)


def stage_all_views(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the eight staging views over the raw tables in ``raw_dir``
    and report each view's row count."""
    warehouse = Warehouse(spark, warehouse_root or new_run_folder(spark, "views"))
    attach_raw_folder(warehouse, raw_dir)
    return view_row_counts(spark, publish_staging_views(spark, warehouse))


PUBLISHED_MODELS = (("intermediate", "order_lines"), *(("marts", m) for m in schemas.MART_NAMES))


def validate_outputs(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """After a run: do the nine raw tables exist, and do the order lines and
    marts hold rows? Counts for all present tables run as one job."""
    expected = [(RAW, name) for name in schemas.EXPECTED_EXPORTS] + list(PUBLISHED_MODELS)
    frames = []
    absent = []
    for layer, name in expected:
        if warehouse.exists(layer, name):
            frames.append(
                warehouse.read(layer, name)
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count")
            )
        else:
            absent.append((name, layer, None))
    schema = "table_name string, layer string, row_count bigint"
    counts = spark.createDataFrame(absent, schema)
    for frame in frames:
        counts = counts.unionByName(frame)
    present = F.col("row_count").isNotNull()
    needs_rows = F.col("layer") != F.lit(RAW)
    return counts.select(
        "table_name",
        present.alias("present"),
        "row_count",
        (present & (~needs_rows | (F.col("row_count") > 0))).alias("ok"),
    )


def load_frames(
    warehouse: Warehouse,
    frames: Mapping[str, DataFrame],
    mode: str = "replace",
    keys: Mapping[str, Sequence[str]] | None = None,
    staged: bool = False,
    staging_dir: str | None = None,
) -> LoadReport:
    """Load tables already held as DataFrames (e.g. read from another
    system) into raw tables, reporting rows written per table."""
    rows = []
    for name, frame in frames.items():
        result = warehouse.write(
            RAW, name, frame, mode=mode, keys=(keys or {}).get(name), staged=staged, staging_dir=staging_dir
        )
        rows.append((name, result.rows))
    return LoadReport(rows)
