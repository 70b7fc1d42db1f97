"""The order collection: its spec and the shape of its stored records.

A document is one order with its customer and lines. Records come typed from
the source tables; the spec declares how their texts are analyzed.
"""

from __future__ import annotations

from docweave.spec import Analyzer, DocSpec, FieldSpec, FieldType

ORDER_COLLECTION = "order_docs"

ORDERS = DocSpec(
    name=ORDER_COLLECTION,
    key="order_key",
    fields=(
        FieldSpec("status", FieldType.KEYWORD),
        FieldSpec("priority", FieldType.KEYWORD),
        FieldSpec("total", FieldType.DOUBLE),
        FieldSpec("ordered_at", FieldType.DATE),
        FieldSpec(
            "customer",
            FieldType.OBJECT,
            fields=(
                FieldSpec("custkey", FieldType.KEYWORD),
                FieldSpec("name", FieldType.TEXT),
                FieldSpec("nation", FieldType.KEYWORD),
            ),
        ),
        FieldSpec(
            "lines",
            FieldType.LIST,
            fields=(
                FieldSpec("line", FieldType.INTEGER),
                FieldSpec("partkey", FieldType.KEYWORD),
                FieldSpec("part_name", FieldType.TEXT, Analyzer.PINYIN),
                FieldSpec("qty", FieldType.DOUBLE),
            ),
        ),
    ),
    stored=("status", "priority", "total", "ordered_at", "customer", "lines"),
)

# A stored order as it was before analysis.
ORDER_RECORD = (
    "status string, priority string, total double, ordered_at timestamp, "
    "customer struct<custkey:string,name:string,nation:string>, "
    "lines array<struct<line:int,partkey:string,part_name:string,qty:double>>"
)
