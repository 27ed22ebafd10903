"""Named schemas and keys of the stored tables and stage datasets."""

from __future__ import annotations

from pyspark.sql import types as T

FLOAT = T.FloatType()
DOUBLE = T.DoubleType()
LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Keyed raw product table (key id); columns key first, then alphabetical, as a keyed scan returns them.
RAW_PRODUCTS = _schema(
    ("id", LONG),
    ("carbohydrates_100g", FLOAT),
    ("fat_100g", FLOAT),
    ("first_packaging_code_geo", STRING),
    ("nutrition_score_fr_100g", FLOAT),
    ("packaging", STRING),
    ("proteins_100g", FLOAT),
)
RAW_KEY = ["id"]

# The ingest file: a column selection of an export, led by its row index.
INGEST_FILE = _schema(
    ("id", LONG),
    ("packaging", STRING),
    ("fat_100g", DOUBLE),
    ("carbohydrates_100g", DOUBLE),
    ("proteins_100g", DOUBLE),
    ("nutrition_score_fr_100g", DOUBLE),
    ("first_packaging_code_geo", STRING),
)

# Keyed prediction table (key id).
PREDICTIONS = _schema(
    ("id", LONG),
    ("carbohydrates_g", FLOAT),
    ("fat_g", FLOAT),
    ("fp_lan", FLOAT),
    ("fp_lon", FLOAT),
    ("nutrition_score", INT),
    ("packaging_label", INT),
    ("prediction", INT),
    ("proteins_g", FLOAT),
)
PREDICTIONS_KEY = ["id"]

# Change feed of the raw table.
PRODUCT_UPDATES = _schema(
    ("seq", LONG),
    ("id", LONG),
    ("carbohydrates_100g", FLOAT),
    ("fat_100g", FLOAT),
    ("first_packaging_code_geo", STRING),
    ("nutrition_score_fr_100g", FLOAT),
    ("packaging", STRING),
    ("proteins_100g", FLOAT),
    ("updated_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
)

# The wide product dump.
PRODUCT_DUMP = _schema(
    ("code", STRING),
    ("product_name", STRING),
    ("brands", STRING),
    ("packaging", STRING),
    ("main_category", STRING),
    ("emb_codes", STRING),
    ("first_packaging_code_geo", STRING),
    ("ingredients_text", STRING),
    ("energy_100g", DOUBLE),
    ("fat_100g", DOUBLE),
    ("carbohydrates_100g", DOUBLE),
    ("proteins_100g", DOUBLE),
    ("sugars_100g", DOUBLE),
    ("salt_100g", DOUBLE),
    ("nutrition_score_fr_100g", DOUBLE),
    ("created_t", LONG),
    ("last_modified_t", LONG),
)

# Columns of the dump that the notebook-style cleaning keeps, with their types.
DUMP_USED = _schema(
    ("product_name", STRING),
    ("packaging", STRING),
    ("main_category", STRING),
    ("nutrition_score_fr_100g", DOUBLE),
    ("fat_100g", DOUBLE),
    ("carbohydrates_100g", DOUBLE),
    ("proteins_100g", DOUBLE),
    ("first_packaging_code_geo", STRING),
)

# Clustered rows of the cleaned dump, keyed by a generated id.
DUMP_CLUSTERS = _schema(
    ("prediction", INT),
    ("packaging", INT),
    ("fat_g", DOUBLE),
    ("carbohydrates_g", DOUBLE),
    ("proteins_g", DOUBLE),
    ("nutrition_score", INT),
    ("fp_lat", DOUBLE),
    ("fp_lon", DOUBLE),
    ("id", LONG),
)

# The seven clustering features of the mart, in vector order; the key is never one of them.
MART_FEATURES = [
    "packaging_label",
    "fat_g",
    "carbohydrates_g",
    "proteins_g",
    "nutrition_score",
    "fp_lan",
    "fp_lon",
]

# The seven clustering features of the cleaned dump, in vector order.
DUMP_FEATURES = [
    "packaging",
    "nutrition_score",
    "fat_g",
    "carbohydrates_g",
    "proteins_g",
    "fp_lat",
    "fp_lon",
]

# Renames from the raw nutrient names to the mart's names.
NUTRIENT_RENAMES = {
    "fat_100g": "fat_g",
    "carbohydrates_100g": "carbohydrates_g",
    "proteins_100g": "proteins_g",
    "nutrition_score_fr_100g": "nutrition_score",
}
