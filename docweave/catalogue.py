"""The product catalogue: its spec and the shape of its stored records.

Source rows carry every value as raw text except the shop object and the
variants list. The spec declares how each field is typed and analyzed; the
default sort is the listing date, newest first.
"""

from __future__ import annotations

from pyspark.sql import types as T

from docweave.spec import Analyzer, DocSpec, FieldSpec, FieldType

COLLECTION = "goods"

CATALOGUE = DocSpec(
    name=COLLECTION,
    key="rec_id",
    fields=(
        FieldSpec("title", FieldType.TEXT, Analyzer.PINYIN),
        FieldSpec("subtitle", FieldType.TEXT, copy_to="all_text"),
        FieldSpec("body", FieldType.TEXT, copy_to="all_text"),
        FieldSpec("brand", FieldType.TEXT, Analyzer.RAW_LOWER),
        FieldSpec("category", FieldType.KEYWORD),
        FieldSpec("tags", FieldType.LIST, element=FieldType.KEYWORD),
        FieldSpec("price", FieldType.DOUBLE),
        FieldSpec("stock", FieldType.INTEGER),
        FieldSpec("on_sale", FieldType.BOOLEAN),
        FieldSpec("rating", FieldType.FLOAT),
        FieldSpec("listed_at", FieldType.DATE, sort_default=True, descending=True),
        FieldSpec(
            "shop",
            FieldType.OBJECT,
            fields=(
                FieldSpec("shop_id", FieldType.KEYWORD),
                FieldSpec("shop_name", FieldType.TEXT, Analyzer.STANDARD),
                FieldSpec("city", FieldType.KEYWORD),
                FieldSpec("level", FieldType.INTEGER),
            ),
        ),
        FieldSpec(
            "variants",
            FieldType.LIST,
            fields=(
                FieldSpec("sku", FieldType.KEYWORD),
                FieldSpec("color", FieldType.KEYWORD),
                FieldSpec("size", FieldType.KEYWORD),
                FieldSpec("qty", FieldType.INTEGER),
            ),
        ),
    ),
    stored=(
        "rec_id", "title", "subtitle", "body", "brand", "category", "tags", "price",
        "stock", "on_sale", "rating", "listed_at", "shop", "variants", "memo",
    ),
)

# A stored record as JSON: scalar values are read as text (a JSON number is
# kept as its text), the shop object and variants list keep their structure.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("on_sale", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("listed_at", T.StringType()),
        T.StructField(
            "shop",
            T.StructType(
                [
                    T.StructField("shop_id", T.LongType()),
                    T.StructField("shop_name", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("level", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "variants",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("sku", T.StringType()),
                        T.StructField("color", T.StringType()),
                        T.StructField("size", T.StringType()),
                        T.StructField("qty", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField("memo", T.StringType()),
    ]
)
