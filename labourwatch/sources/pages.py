"""Landed API pages: envelope checks and unwrapping of the vacancy documents.

Bodies are parsed once into VARIANT (Spark's semi-structured binary form); the
array of items is exploded natively, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = ("page_uid bigint, run_id string, source_system string, region_code string, page_no int, "
               "request_url string, request_params map<string,string>, http_status int, "
               "fetched_at timestamp, body string")

ENDPOINT_PREFIX = "/api/v1/vacancies/region/"


def _is_object_json(text: Column) -> Column:
    return F.coalesce(text.startswith("{"), F.lit(False))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Add body_is_object, meta_is_object, response_meta (the meta object as
    JSON, else NULL) and the variant array ``_items`` (NULL unless the body is
    an object whose results.vacancies is an array)."""
    v = F.try_parse_json(F.col("body"))
    out = pages.withColumn("_v", v)
    body_obj = F.col("_v").isNotNull() & F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False))
    meta_json = F.to_json(F.try_variant_get(F.col("_v"), "$.meta", "variant"))
    out = (out.withColumn("body_is_object", body_obj)
              .withColumn("meta_is_object", body_obj & _is_object_json(meta_json))
              .withColumn("response_meta", F.when(F.col("meta_is_object"), meta_json))
              .withColumn("_items", F.when(body_obj, F.try_variant_get(F.col("_v"), "$.results.vacancies",
                                                                        "array<variant>"))))
    return out.drop("_v")


def page_scan(pages: DataFrame) -> DataFrame:
    """Per page: is the body an object, is its meta an object, how many items."""
    p = parsed_pages(pages)
    return p.select("page_uid", "body_is_object", "meta_is_object",
                    F.size(F.col("_items")).cast("int").alias("vacancies_len")).withColumn(
        "vacancies_len", F.when(F.col("vacancies_len") >= 0, F.col("vacancies_len")))


def _text(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def unwrap_items(pages: DataFrame, keep_page_columns=True) -> DataFrame:
    """One row per object element of results.vacancies; an element whose member
    'vacancy' is an object is replaced by that member. Adds item_pos (0-based),
    payload (the document as compact JSON with keys sorted), vacancy_id,
    date_modify and region_code as sent."""
    p = parsed_pages(pages)
    exploded = p.select("*", F.posexplode(F.col("_items")).alias("item_pos", "_e")).drop("_items")
    elem_json = F.to_json(F.col("_e"))
    inner = F.try_variant_get(F.col("_e"), "$.vacancy", "variant")
    inner_json = F.to_json(inner)
    inner_obj = _is_object_json(inner_json)
    items = (exploded.withColumn("_ej", elem_json)
                     .filter(_is_object_json(F.col("_ej")))
                     .withColumn("_doc", F.when(inner_obj, inner).otherwise(F.col("_e")))
                     .withColumn("payload", F.when(inner_obj, inner_json).otherwise(F.col("_ej"))))
    items = items.select(
        *[c for c in pages.columns if keep_page_columns or c == "page_uid"], "response_meta",
        F.col("item_pos").cast("int").alias("item_pos"), "payload",
        _text(F.col("_doc"), "$.id").alias("vacancy_id"),
        _text(F.col("_doc"), "$.date_modify").alias("date_modify"),
        _text(F.col("_doc"), "$.region.region_code").alias("region_code_item"))
    return items


def payload_sha256(payload: Column) -> Column:
    """SHA-256 of the canonical JSON text of a document (keys sorted, compact)."""
    return F.sha2(F.to_json(F.parse_json(payload)), 256)
