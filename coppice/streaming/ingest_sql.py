"""DuckDB SQL equivalent of the upload ingestion stream's final output."""

from coppice.plans.shared_sql import CSV_VALIDATION_RESULTS, cell_by_name
from coppice.sources.catalog import MEASURES

_TYPED_MEASURES = ", ".join(
    f"try_cast({cell_by_name(name)} AS DOUBLE) AS {column}"
    for name, column in MEASURES.items()
)

STREAM_CSV_INGEST_SQL = f"""
WITH {CSV_VALIDATION_RESULTS},
latest AS (
    FROM fit_files QUALIFY row_number() OVER (
        PARTITION BY dataset_version, file_name ORDER BY uploaded_at DESC, file_id DESC) = 1)
SELECT file_id, row_no, dataset_version, file_name, {cell_by_name("Id")} AS id_text,
       {_TYPED_MEASURES}, {cell_by_name("Species")} AS species
FROM latest JOIN file_rows USING (file_id)"""
