"""Access to the quote API's JSON pages.

A page looks like
``{"response": {"header": {"resultCode", "resultMsg"},
"body": {"items": {"item": [...]}, "numOfRows", "pageNo", "totalCount"}}}``.
``item`` may be a list, a single object, or empty in several spellings.

Two built-in parsers are combined, both JVM-side:

* ``try_parse_json`` (VARIANT) tells the JSON *kind* of a node exactly
  (object, array, string, number, null, absent);
* ``from_json`` with string leaves returns each value's JSON *text* as sent
  (``12.0`` stays ``12.0``), which the strict Staging parsers need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteyard import schemas


def variant(payload: Column) -> Column:
    """The payload as a VARIANT; null when it is not exactly one strict JSON value.

    Spark's parsers stop after the first value, so the text is parsed as the
    first of two elements of a list whose second is a hash of the text. Text
    that closes the list early would have to hold its own hash.
    """
    mark = F.xxhash64(payload)
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "bigint") == mark
    return F.when(alone, F.variant_get(wrapped, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when absent, a variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def kind(node_v: Column) -> Column:
    """JSON kind of a node: OBJECT, ARRAY, STRING, VOID (JSON null), BIGINT,
    DECIMAL, DOUBLE, BOOLEAN, or null when the node is absent."""
    return F.regexp_extract(F.schema_of_variant(node_v), r"^[A-Z]+", 0)


def text_of(node_v: Column) -> Column:
    """Scalar node as text (numbers and booleans as their value)."""
    return F.try_variant_get(node_v, "$", "string")


def is_present(node_v: Column) -> Column:
    """The key exists and is not JSON null."""
    return node_v.isNotNull() & ~F.is_variant_null(node_v)


def item_shape(v: Column) -> Column:
    """Shape of ``response.body.items.item``.

    'list' (a JSON array), 'object' (one non-empty object), 'empty' (absent,
    null, '', {} or [] at either level) or 'bad' (a non-empty string, number
    or boolean in ``items`` or ``item``; any other container counts as empty).
    Kinds are inferred only for the nodes that need them: an array is
    recognised by casting, and ``items`` is inspected only when it has no
    ``item``.
    """
    items_v = node(v, "$.response.body.items")
    item_v = node(v, "$.response.body.items.item")
    scalar = ["BIGINT", "DECIMAL", "DOUBLE", "BOOLEAN"]
    is_array = F.try_variant_get(item_v, "$", "array<variant>").isNotNull()
    item_k = kind(item_v)
    items_k = kind(items_v)
    items_bad = item_v.isNull() & (items_k.isin(scalar) | ((items_k == "STRING") & (text_of(items_v) != "")))
    item_bad = item_k.isin(scalar) | ((item_k == "STRING") & (text_of(item_v) != ""))
    return (
        F.when(is_array, F.lit("list"))
        .when(items_bad | item_bad, F.lit("bad"))
        .when((item_k == "OBJECT") & (F.schema_of_variant(item_v) != "OBJECT<>"), F.lit("object"))
        .otherwise(F.lit("empty"))
    )


def item_count(v: Column, shape: Column) -> Column:
    """Number of items: list elements, 1 for an object, 0 otherwise."""
    arr_size = F.size(F.try_variant_get(node(v, "$.response.body.items.item"), "$", "array<variant>"))
    return F.when(shape == "list", arr_size).when(shape == "object", F.lit(1)).otherwise(F.lit(0))


def _items_schema(item: str) -> str:
    return f"struct<response: struct<body: struct<items: struct<item: {item}>>>>"


def page_items(payload: Column, v: Column) -> Column:
    """The page's items as an array of structs with the 15 fields as sent;
    ``v`` is the payload as a VARIANT.

    A list of objects is read in one parse. Only other pages look at the
    VARIANT, to tell a single object from the empty and malformed shapes, and
    to keep list elements that are no objects as nulls, even texts that hold
    an object. Null when there is no item or the payload is not JSON.
    """

    def items(kind_of_item: str) -> Column:
        return F.from_json(payload, _items_schema(kind_of_item))["response"]["body"]["items"]["item"]

    item = schemas.ITEM_STRUCT.simpleString()
    shape = item_shape(v)
    elements = F.try_variant_get(node(v, "$.response.body.items.item"), "$", "array<variant>")
    mixed = F.zip_with(
        items("array<string>"),
        elements,
        lambda text, element: F.from_json(
            F.when(F.schema_of_variant(element).startswith("OBJECT"), text), schemas.ITEM_STRUCT
        ),
    )
    others = F.when(shape == "object", F.array(items(item))).when(shape == "list", mixed)
    return F.when(v.isNotNull(), F.coalesce(items(f"array<{item}>"), others))


def header_text(v: Column, field: str) -> Column:
    return text_of(node(v, f"$.response.header.{field}"))


def body_node(v: Column, field: str) -> Column:
    return node(v, f"$.response.body.{field}")
