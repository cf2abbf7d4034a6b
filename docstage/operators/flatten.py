"""Flatten landed documents into staging rows.

Input is a documents DataFrame with a VARIANT column ``doc`` (see
``PageLog.documents``). Each function is one projection, plus one generator
for the invoice items, so the whole flattening runs inside a single stage
with no shuffle. ``carry`` names input columns to keep next to the output
columns (e.g. ``response_id``, ``pos``, ``run_id``, ``fetched_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstage import schemas
from docstage.functions import cleaning as C
from docstage.functions import values as V


def _doc() -> Column:
    return F.col("doc")


def objects_only(docs: DataFrame) -> DataFrame:
    """Documents that are JSON objects; anything else gives no row."""
    return docs.filter(V.is_object(_doc()))


def _t(path: str) -> Column:
    return V.text(_doc(), path)


def _v(path: str) -> Column:
    return V.at(_doc(), path)


def customer_columns() -> list[Column]:
    return [
        _t("$.id").alias("customer_id"),
        _t("$.type").alias("customer_type"),
        _t("$.identification").alias("customer_identification"),
        C.join_name_parts(_v("$.name")).alias("customer_name"),
        C.to_flag(_v("$.active")).alias("customer_active"),
        C.to_flag(_v("$.vat_responsible")).alias("customer_vat_responsible"),
        _t("$.id_type.name").alias("customer_id_type_name"),
        _t("$.fiscal_responsibilities[0].name").alias("customer_fiscal_responsibility_name"),
        _t("$.address.address").alias("customer_address"),
        _t("$.city.city_name").alias("customer_city_name"),
        _t("$.city.state_name").alias("customer_state_name"),
        _t("$.phones[0].number").alias("customer_phone_number"),
        _t("$.email").alias("customer_email"),
    ]


def flatten_customers(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One 13-column customer row per object document, repeats kept."""
    return objects_only(docs).select(*(carry or []), *customer_columns())


def product_columns() -> list[Column]:
    return [
        _t("$.id").alias("product_id"),
        C.default_if_missing(_v("$.code")).alias("product_code"),
        C.default_if_missing(_v("$.name")).alias("product_name"),
        C.to_money(_v("$.prices[0].price_list[0].value")).alias("product_price"),
        F.lit(0.0).alias("product_cost"),
        C.to_int(_v("$.available_quantity")).alias("product_stock"),
        C.boolean_or_null(_v("$.active")).alias("product_status"),
        _t("$.account_group.name").alias("category_name"),
        _t("$.type").alias("product_type"),
        _t("$.tax_classification").alias("tax_classification"),
        C.to_bit(_v("$.tax_included")).alias("tax_included"),
        _t("$.unit.unit_label").alias("unit_label"),
        _t("$.additional_fields.brand").alias("brand"),
        _t("$.metadata.created").alias("created_date"),
        _t("$.metadata.last_updated").alias("last_updated"),
        C.to_bit(_v("$.stock_control")).alias("has_stock_control"),
        F.coalesce(F.array_size(V.as_array(_doc(), "$.warehouses")), F.lit(0)).cast("bigint")
        .alias("warehouse_count"),
    ]


def flatten_products(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One 17-column product row per object document, money, integer and bit
    values coerced."""
    return objects_only(docs).select(*(carry or []), *product_columns())


# -- invoices -----------------------------------------------------------------

def item_reason(x: Column) -> Column:
    """Why an element of ``items`` cannot be flattened, or NULL when it can."""
    return (
        F.when(~V.is_object(x), F.lit("item_not_object"))
        .when(V.is_nonempty_container(V.at(x, "$.price.value")), F.lit("bad_price"))
        .when(V.is_nonempty_container(V.at(x, "$.taxes[0].value")), F.lit("bad_tax"))
    )


def with_items(docs: DataFrame) -> DataFrame:
    """Add ``items`` (array<variant> or NULL) and ``first_bad`` (1-based
    position of the first bad item, 0 when none)."""
    items = V.as_array(_doc(), "$.items")
    return docs.withColumn("items", items).withColumn(
        "first_bad",
        F.coalesce(F.array_position(F.transform("items", lambda x: item_reason(x).isNotNull()), True),
                   F.lit(0)),
    )


def line_count(doc: Column) -> Column:
    """Rows ``flatten_invoice_lines`` gives for one document: 0 for a
    non-object, 1 for a placeholder, else the items before the first bad one."""
    items = V.as_array(doc, "$.items")
    first_bad = F.coalesce(F.array_position(F.transform(items, lambda x: item_reason(x).isNotNull()), True),
                           F.lit(0))
    n = F.array_size(items)
    return (F.when(~V.is_object(doc), F.lit(0))
            .when(items.isNull() | (n == 0), F.lit(1))
            .when(first_bad > 0, first_bad - 1)
            .otherwise(n))


def invoice_id(doc: Column, response_id: Column, pos: Column) -> Column:
    """Trimmed id; a missing, null or blank id gets one generated id per
    document (hashed from where the document was landed)."""
    t = C.trim_unicode(V.text(doc, "$.id"))
    return F.when(t.isNull() | (t == ""), C.uuid_from(F.lit("invoice"), response_id, pos)).otherwise(t)


HEADER_FIELDS = ["invoice_id", "invoice_number", "invoice_date", "status", "created_date", "customer_id",
                 "customer_name", "customer_email", "customer_phone", "seller_name", "warehouse_name",
                 "reference_number", "document_type", "notes"]


def invoice_header_columns() -> list[Column]:
    """The invoice header fields, in ``HEADER_FIELDS`` order."""
    return [
        invoice_id(_doc(), F.col("response_id"), F.col("pos")).alias("invoice_id"),
        V.text(V.first_truthy(_v("$.document_number"), _v("$.number"))).alias("invoice_number"),
        _t("$.date").alias("invoice_date"),
        V.text(V.first_truthy(_v("$.state"), _v("$.status"))).alias("status"),
        V.text(V.first_truthy(_v("$.created_at"), _v("$.date"))).alias("created_date"),
        _t("$.customer.id").alias("customer_id"),
        _t("$.customer.name").alias("customer_name"),
        _t("$.customer.email").alias("customer_email"),
        _t("$.customer.phone").alias("customer_phone"),
        _t("$.seller.name").alias("seller_name"),
        _t("$.warehouse.name").alias("warehouse_name"),
        _t("$.reference_number").alias("reference_number"),
        _t("$.document_type").alias("document_type"),
        _t("$.observations").alias("notes"),
    ]


def flatten_invoice_lines(docs: DataFrame, carry: list[str] | None = None,
                          scalar_price: bool = False) -> DataFrame:
    """One 22-column row per usable item of each object invoice document.

    Items before the first bad item are flattened; that item and all later
    ones are left to ``invoice_rejects``. An invoice whose items are missing,
    not an array or empty gives one placeholder row (item_id '0', item fields
    NULL, measures 0.0). With ``scalar_price`` a bare-number price is read as
    the price instead of 0.0. Needs ``response_id`` and ``pos`` in ``docs``.

    The header is read once per document, before the items are unnested, and
    the document itself is dropped before the unnest, so each line carries
    only its item. Documents whose first item is bad unnest to nothing; a filter
    on them would be moved before the projection and inspect all items twice.
    """
    carry = carry or []
    keep = list(dict.fromkeys([*carry, "response_id", "pos"]))
    header = with_items(objects_only(docs)).select(*keep, *invoice_header_columns(), "items", "first_bad")
    n_good = F.when(F.col("first_bad") > 0, F.col("first_bad") - 1).otherwise(F.array_size("items"))
    good = F.when(F.array_size("items") > 0, F.slice("items", F.lit(1), n_good)).otherwise(F.array(F.lit(None).cast("variant")))
    lines = header.select(*keep, *HEADER_FIELDS, F.explode(good).alias("item"))
    x = F.col("item")  # NULL in a placeholder, which gives the defaults below
    price = V.at(x, "$.price.value")
    if scalar_price:
        price = F.when(V.is_number(V.at(x, "$.price")), V.at(x, "$.price")).otherwise(price)

    def measure(path: str) -> Column:
        return C.measure_or_zero(V.at(x, path))

    item_cols = {
        "item_id": C.blank_to_default(V.text(x, "$.id"), "0"),
        "product_id": V.text(x, "$.code"),
        "item_description": V.text(x, "$.description"),
        "item_quantity": measure("$.quantity"),
        "item_price": C.number_or_zero(price),
        "item_total": measure("$.total"),
        "item_tax": C.number_or_zero(V.at(x, "$.taxes[0].value")),
        "item_discount": measure("$.discount"),
    }
    out = []
    for f in schemas.INVOICE_LINES.fields:
        c = item_cols[f.name] if f.name in item_cols else F.col(f.name)
        out.append(c.cast(f.dataType).alias(f.name))
    return lines.select(*carry, *out)


def invoice_item_rows(docs: DataFrame) -> DataFrame:
    """Every element of ``items`` of each object document with its 0-based
    position and JSON text; one all-NULL row when items is missing, not an
    array or empty."""
    d = objects_only(docs).select("response_id", "pos", V.as_array(_doc(), "$.items").alias("items"))
    d = d.select("response_id", "pos",
                 F.when(F.array_size("items") > 0, F.col("items")).alias("items"))
    e = d.select("response_id", "pos", F.posexplode_outer("items").alias("item_pos", "item"))
    return e.select("response_id", "pos", F.col("item_pos").cast("int").alias("item_pos"),
                    F.when(F.col("item_pos").isNotNull(), F.to_json("item")).alias("item"))


def invoice_rejects(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Documents and items that line flattening sets aside, with a reason.

    A non-object document gives one row (item_pos NULL, 'not_object'). In an
    object document the first bad item gives one row with its reason and each
    later item one row with 'after_bad_item'. ``doc`` is the JSON text of what was
    set aside. One pass: each document builds its list of reject rows, which is
    then exploded.
    """
    keep = list(dict.fromkeys([*(carry or []), "response_id", "pos"]))
    d = with_items(docs.select(*keep, "doc").withColumn("_obj", V.is_object(_doc())))
    fb = F.col("first_bad")
    tail = F.slice("items", fb, F.array_size("items") - fb + 1)
    from_bad = F.transform(tail, lambda x, k: F.struct(
        (fb - 1 + k).cast("int").alias("item_pos"),
        F.when(k == 0, item_reason(x)).otherwise(F.lit("after_bad_item")).alias("reason"),
        V.json_text(x).alias("doc")))
    not_obj = F.array(F.struct(F.lit(None).cast("int").alias("item_pos"), F.lit("not_object").alias("reason"),
                               V.json_text(_doc()).alias("doc")))
    rejects = F.when(~F.col("_obj"), not_obj).when(fb > 0, from_bad)
    return d.select(*keep, F.explode(rejects).alias("r")).select(*keep, "r.item_pos", "r.reason", "r.doc")


PAYMENT_HEADER = ["invoice_id", "invoice_number", "invoice_date", "invoice_total", "seller_id", "customer_id",
                  "customer_identification", "payment_method", "payment_value"]
PAYMENT_ITEM = ["item_id", "item_code", "item_quantity", "item_price", "item_description", "item_total"]


def payment_header_columns() -> list[Column]:
    return [
        _t("$.id").alias("invoice_id"),
        _t("$.number").alias("invoice_number"),
        _t("$.date").alias("invoice_date"),
        V.number_or_null(_v("$.total")).alias("invoice_total"),
        _t("$.seller").alias("seller_id"),
        _t("$.customer.id").alias("customer_id"),
        _t("$.customer.identification").alias("customer_identification"),
        _t("$.payments[0].name").alias("payment_method"),
        V.number_or_null(_v("$.payments[0].value")).alias("payment_value"),
    ]


def payment_item_columns(x: Column) -> list[Column]:
    """Raw item fields; an element that is not an object gives NULLs."""
    return [
        V.text(x, "$.id").alias("item_id"),
        V.text(x, "$.code").alias("item_code"),
        V.number_or_null(V.at(x, "$.quantity")).alias("item_quantity"),
        V.number_or_null(V.at(x, "$.price")).alias("item_price"),
        V.text(x, "$.description").alias("item_description"),
        V.number_or_null(V.at(x, "$.total")).alias("item_total"),
    ]


def flatten_invoice_payments(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per element of items (all of them, no defaults or id repair),
    with header total, raw seller and first payment; one row with NULL item
    fields when items is missing, not an array or empty. The header is read
    once per document, before the items are unnested."""
    carry = carry or []
    items = V.as_array(_doc(), "$.items")
    d = objects_only(docs).select(*carry, *payment_header_columns(),
                                  F.when(F.array_size(items) > 0, items).alias("items"))
    e = d.select(*carry, *PAYMENT_HEADER, F.explode_outer("items").alias("item"))
    return e.select(*carry, *PAYMENT_HEADER, *payment_item_columns(F.col("item")))


def last_line_per_invoice(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The payments report keeping only each invoice's last item in array
    order (or the NULL-item row); no explode and no shuffle."""
    carry = carry or []
    items = V.as_array(_doc(), "$.items")
    last = F.when(F.array_size(items) > 0, F.element_at(items, -1))
    d = objects_only(docs).select(*carry, *payment_header_columns(), last.alias("item"))
    return d.select(*carry, *PAYMENT_HEADER, *payment_item_columns(F.col("item")))
