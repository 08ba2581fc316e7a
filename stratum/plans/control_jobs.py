"""Jobs over the stored control table (``load_control``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import control as C
from stratum.plans.common import publish
from stratum.sources.extract import extract_source
from stratum.sources.tables import read_named

# Copies added by default: (PipelineId, SourceTable, PrimaryKey, TargetTable).
DEFAULT_CLONES = [
    (9001, "po_line_notes", "NOTE_ID", "po_note_dim"),
    (9002, "vendor_terms", "VNDR_SID,TERM_CD", "vendor_terms_dim"),
]

# Reference SQL (DuckDB) for the rows a raw load of topic 'supply' processes.
SELECT_RAW_LOADS_SQL = """
SELECT PipelineId, Topic, replace(PrimaryKey, ' ', '') AS PrimaryKey, SourceSchema, SourceTable, TargetSchema,
       TargetTable, SourceFormat, LoadType, LoadByDateColumnName, TargetWorkspaceName,
       TargetDestinationWorkspace, TargetDestinationLakehouse
FROM load_control
WHERE IsEnabled AND SourceLayer = 'OnPrem' AND MergeFlag = 0 AND SourceTable IS NOT NULL
  AND PrimaryKey IS NOT NULL AND Topic = 'supply'
"""

# Reference SQL (DuckDB) for the curated sources of every semantic target.
SELECT_SEMANTIC_LOADS_SQL = """
SELECT DISTINCT SourceTable, TargetTable, replace(PrimaryKey, ' ', '') AS PrimaryKey
FROM load_control WHERE IsEnabled AND SourceLayer = 'Curated' AND PrimaryKey IS NOT NULL
"""

# Reference SQL (DuckDB) for the source-history flag.
FLAG_SOURCE_HISTORY_SQL = """
SELECT PipelineId, coalesce(contains(TargetSchema, 'edw') AND contains(lower(LoadByDateColumnName), 'start_dt'), false)
       AS IsEDW
FROM load_control
"""

# Reference SQL (DuckDB) for key lists as arrays.
NORMALIZE_KEY_LISTS_SQL = """
SELECT PipelineId, string_split(replace(PrimaryKey, ' ', ''), ',') AS key_columns FROM load_control
"""

# Reference SQL (DuckDB) for the control table retargeted to the production destination.
RETARGET_CONTROL_ENVIRONMENT_SQL = """
SELECT * REPLACE ('prod-ws-01' AS TargetDestinationWorkspace, 'prod-lh-01' AS TargetDestinationLakehouse)
FROM load_control
"""

# Reference SQL (DuckDB) for the control table with the default copies of its highest-id row.
CLONE_CONTROL_ROWS_SQL = """
SELECT * FROM load_control
UNION ALL
SELECT t.* REPLACE (o.pid AS PipelineId, o.st AS SourceTable, o.pk AS PrimaryKey, o.tt AS TargetTable)
FROM (SELECT * FROM load_control ORDER BY PipelineId DESC LIMIT 1) t,
     (VALUES (9001, 'po_line_notes', 'NOTE_ID', 'po_note_dim'),
             (9002, 'vendor_terms', 'VNDR_SID,TERM_CD', 'vendor_terms_dim')) o(pid, st, pk, tt)
"""


def control(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "load_control")


def select_raw_loads(spark: SparkSession, root: str, pipeline_id: int | None = None, topic: str | None = "supply",
                     **filters) -> DataFrame:
    return C.select_pipelines(control(spark, root), pipeline_id=pipeline_id, topic=topic, **filters)


def select_semantic_loads(spark: SparkSession, root: str, targets: list[str] | None = None) -> DataFrame:
    return C.select_semantic_pipelines(control(spark, root), targets)


def flag_source_history(spark: SparkSession, root: str) -> DataFrame:
    return C.flag_source_history(control(spark, root))


def normalize_key_lists(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_key_lists(control(spark, root))


def retarget_control_environment(spark: SparkSession, root: str, workspace: str = "prod-ws-01",
                                 lakehouse: str = "prod-lh-01") -> DataFrame:
    """Writes the control table retargeted to another environment and returns it."""
    return publish(spark, C.retarget(control(spark, root), workspace, lakehouse), "control_copy", "load_control")


def clone_control_rows(spark: SparkSession, root: str, overrides: list | None = None) -> DataFrame:
    return C.clone_control_rows(control(spark, root), DEFAULT_CLONES if overrides is None else overrides)


def extract_source_job(spark: SparkSession, root: str, pipeline_id: int = 106) -> DataFrame:
    """Extracts the source of one control row (default: the invoice lines pipeline)."""
    rows = control(spark, root).filter(f"PipelineId = {int(pipeline_id)}").collect()
    if not rows:
        raise ValueError(f"no control row {pipeline_id}")
    return extract_source(spark, rows[0].asDict(), root)
