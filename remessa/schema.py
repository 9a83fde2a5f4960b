"""Declared tables, column lists and business constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw movement table, column by column, in stored order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("cod", T.LongType()),
    ("cod_ra", T.LongType()),
    ("cod_mo", T.LongType()),
    ("cod_00aaaj", T.StringType()),
    ("dat_ult_at", T.TimestampNTZType()),
    ("qtd_doc_seg_n", T.LongType()),
    ("qtd_doc_seg_r", T.LongType()),
    ("vlr_doc_seg_emit", T.DoubleType()),
    ("vlr_premio_cobra", T.DoubleType()),
    ("vlr_sinistro_avi", T.DoubleType()),
    ("vlr_sinistro_pag", T.DoubleType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# Column names as the extract header spells them, in declared order.
EXTRACT_HEADER = [
    "COD", "COD_RA", "COD_MO", "00AAAJ", "DAT_ULT_AT", "QTD_DOC_SEG_N",
    "QTD_DOC_SEG_R", "VLR_DOC_SEG_EMIT", "VLR_PREMIO_COBRA", "VLR_SINISTRO_AVI",
    "VLR_SINISTRO_PAG",
]
# Header name -> raw table column: lower case, except 00AAAJ which becomes cod_00aaaj.
HEADER_TO_COLUMN = dict(zip(EXTRACT_HEADER, RAW_COLUMNS))

# Field texts that mean "no value" in an extract.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>"]

CODE_COLUMNS = ["cod", "cod_ra", "cod_mo"]
COUNT_COLUMNS = ["qtd_doc_seg_n", "qtd_doc_seg_r"]
INTEGER_COLUMNS = CODE_COLUMNS + COUNT_COLUMNS
AMOUNT_COLUMNS = ["vlr_doc_seg_emit", "vlr_premio_cobra", "vlr_sinistro_avi", "vlr_sinistro_pag"]
NUMERIC_COLUMNS = CODE_COLUMNS + COUNT_COLUMNS + AMOUNT_COLUMNS
STATUS_CODE_COLUMN = "cod_00aaaj"
STATUS_CODE_MAX_CHARS = 6
DATE_COLUMN = "dat_ult_at"

# The report view of a movement: customer, date and the four amounts.
REPORT_COLUMNS = ["cod", DATE_COLUMN] + AMOUNT_COLUMNS

# The customer lookup.
LOOKUP_SCHEMA = T.StructType([
    T.StructField("cod", T.LongType()),
    T.StructField("nome_cliente", T.StringType()),
    T.StructField("segmento", T.StringType()),
])

# The manifest of delivered extract files and the lines of those files.
FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("declared_rows", T.LongType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Name given to a movement whose customer the lookup does not know.
DEFAULT_CUSTOMER_NAME = "Cliente não encontrado"
# The only status code a valid movement carries.
ALLOWED_STATUS_CODES = ["aaaa"]

# Names of the published tables of the daily refresh.
RAW_TABLE = "tb_raw_data"
REPORT_TABLE = "tb_soma_valores_fevereiro"
ENRICHED_TABLE = "tb_consulta_ref"
SPLIT_TABLE_PREFIX = "tb_codra_"
