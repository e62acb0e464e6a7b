"""Per-host page template inference using equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of the host. Tokens generated by the same
part of a template have equal vectors, so frequent tokens are grouped by vector into equivalence
classes. A class is valid if its tokens appear in the same order on every page. Valid classes are
nested along the DOM tree to form the template; any remaining text is slot content.

A vector has one entry per page of the host, so it is never materialized: Spark sums the hashes of
its entries instead. The sum is partially aggregated before the shuffle, regardless of host skew.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warnpanel.llm.batches import iter_slices
from warnpanel.llm.html_pages import ROOT, TEXT, Page
from warnpanel.operators.joins import LookupTable, join_aggregate, shuffled
from warnpanel.sources.storage import materialize_columns

_OCCURRENCE_COLUMNS = (
    "host string, page long, token long, parent long, is_text boolean, depth int, count int,"
    " first int, second int, chars long"
)
_TEMPLATE_TOKEN_TYPE = "struct<token: long, fixed: boolean, share: double>"
# Down-weights repeated records, such as comments and teasers, when locating the main content.
_RECORD_WEIGHT = 0.1


def infer_templates(
    pages: DataFrame, min_share: float, min_text_pages: int
) -> DataFrame:
    """Infer a ``template`` per ``host`` from rows of ``host``, ``page`` (a hash) and ``html``.

    A template is a list of tokens. Tokens marked ``fixed`` are static template text. The rest are
    elements, each with the ``share`` of its parent's slot text that it holds on an average page.

    A token is frequent if it appears on at least two pages and at least ``min_share`` of the host's
    pages. This bounds a host's frequent tokens to ``1 / min_share`` times its average token count
    per page. Text tokens must also appear on at least ``min_text_pages`` pages, since a few
    articles may share a line by chance.
    """
    occurrences = materialize_columns(_extract_token_occurrences(pages))
    frequent_tokens = LookupTable(
        _find_frequent_tokens(occurrences, min_share, min_text_pages),
        ["host", "token"],
        384,
    )
    classes = _check_class_ordering(frequent_tokens.join_to(occurrences, ["page"]))
    token_struct = F.struct(
        *"depth token parent is_text vector ordered pages occurrences total_chars".split()
    )
    build_template_udf = F.arrow_udf(
        _build_template_batch, f"array<{_TEMPLATE_TOKEN_TYPE}>"
    )
    return (
        frequent_tokens.table.select("host", "token", "vector", "facts.*")
        .join(shuffled(classes), ["host", "vector"])
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(token_struct)).alias("tokens"))
        .select("host", build_template_udf("tokens").alias("template"))
    )


def _extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Parse the pages and return one row per page and distinct token."""
    schema = to_arrow_schema(StructType.fromDDL(_OCCURRENCE_COLUMNS))

    def iter_token_rows(host: str, page: int, html: str | None):
        depths = {}
        for token_id, token in Page(html).tokens.items():
            depths[token_id] = depths.get(token.parent, -1) + 1
            node_fields = token_id, token.parent, token.tag == TEXT, depths[token_id]
            yield host, page, *node_fields, token.count, token.first, token.second, token.chars

    def parse_batches(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["html"]):
                rows = [
                    row
                    for page in batch[row_slice].to_pylist()
                    for row in iter_token_rows(**page)
                ]
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return pages.select("host", "page", "html").mapInArrow(
        parse_batches, _OCCURRENCE_COLUMNS
    )


def _find_frequent_tokens(
    occurrences: DataFrame, min_share: float, min_text_pages: int
) -> DataFrame:
    """Return each frequent token with its hashed ``vector`` and a ``facts`` metadata struct."""
    entry_hash = F.xxhash64("page", "count").cast("decimal(19, 0)")
    token_stats = (
        occurrences.groupBy("host", "token", "parent", "is_text", "depth")
        .agg(
            F.sum(entry_hash).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.sum("chars").alias("total_chars"),
        )
        .where(
            F.col("pages")
            >= F.when(F.col("is_text"), max(min_text_pages, 2)).otherwise(2)
        )
    )
    host_page_counts = occurrences.where(F.col("token") == ROOT).groupBy("host").count()
    metadata = F.struct(
        "parent", "is_text", "depth", "pages", "occurrences", "total_chars"
    )
    return (
        join_aggregate(token_stats, host_page_counts, ["host"])
        .where(F.col("pages") >= min_share * F.col("count"))
        .select("host", "token", "vector", metadata.alias("facts"))
    )


def _check_class_ordering(occurrences: DataFrame) -> DataFrame:
    """Compute the ``ordered`` flag for each equivalence class.

    A class is ordered if its tokens appear in the same order on every page, and all of them appear
    before any of them repeats.
    """
    position = F.row_number().over(
        Window.partitionBy("host", "page", "vector").orderBy("first")
    )
    return (
        occurrences.select("host", "page", "vector", "token", "first", "second")
        .distinct()
        .withColumn("place", position)
        .groupBy("host", "page", "vector")
        .agg(
            F.bit_xor(F.xxhash64("token", "place")).alias("order"),
            F.coalesce(F.max("first") < F.min("second"), F.lit(True)).alias("complete"),
        )
        .groupBy("host", "vector")
        .agg(
            ((F.min("order") == F.max("order")) & F.every("complete")).alias("ordered")
        )
    )


def _build_template_batch(hosts: pa.Array) -> pa.Array:
    token_type = pa.struct(
        {"token": pa.int64(), "fixed": pa.bool_(), "share": pa.float64()}
    )
    return pa.array(
        (_build_template(tokens.as_py()) for tokens in hosts), pa.list_(token_type)
    )


def _build_template(tokens: list[dict]) -> list[dict]:
    """Build a host's template from its frequent ``tokens``, which must be sorted parents first.

    An unordered class is split into single-token classes. A class that spans several parent classes
    is split into one class per parent. Text is fixed if it shares a class with an ancestor element.
    """
    elements = {token["token"]: token for token in tokens if not token["is_text"]}
    class_ids = {}
    class_by_token = {}
    class_sizes = {}
    for token_id, element in elements.items():
        class_key = element["vector"] if element["ordered"] else token_id
        parent_id = element["parent"]
        if (
            token_id != ROOT
            and element["ordered"]
            and class_key == elements[parent_id]["vector"]
        ):
            class_by_token[token_id] = class_by_token[parent_id]
        else:
            class_by_token[token_id] = class_ids.setdefault(
                (class_key, class_by_token.get(parent_id)), len(class_ids)
            )
        class_sizes[class_by_token[token_id]] = (
            class_sizes.get(class_by_token[token_id], 0) + 1
        )

    def is_fixed(text_token: dict) -> bool:
        ancestor = elements[text_token["parent"]]
        while ancestor["vector"] != text_token["vector"] and ancestor["token"] != ROOT:
            ancestor = elements[ancestor["parent"]]
        return text_token["ordered"] and ancestor["vector"] == text_token["vector"]

    fixed_tokens = [token for token in tokens if token["is_text"] and is_fixed(token)]
    slot_chars = {
        token_id: element["total_chars"] for token_id, element in elements.items()
    }
    for text_token in fixed_tokens:
        slot_chars[text_token["parent"]] -= text_token["total_chars"]
    descendants = [element for element in elements.values() if element["token"] != ROOT]
    for element in reversed(descendants):
        token_id, parent_id = element["token"], element["parent"]
        starts_class = (
            class_by_token[token_id] != class_by_token[parent_id]
            and class_sizes[class_by_token[token_id]] > 1
        )
        if starts_class and element["occurrences"] > element["pages"]:
            slot_chars[token_id] *= _RECORD_WEIGHT
        slot_chars[parent_id] += slot_chars[token_id] - element["total_chars"]

    mean_chars = {
        token_id: chars / elements[token_id]["pages"]
        for token_id, chars in slot_chars.items()
    }
    shares = {
        element["token"]: mean_chars[element["token"]]
        / max(mean_chars[element["parent"]], 1)
        for element in descendants
    }
    return [
        *(
            {"token": text_token["token"], "fixed": True, "share": 0.0}
            for text_token in fixed_tokens
        ),
        *(
            {"token": token_id, "fixed": False, "share": share}
            for token_id, share in shares.items()
        ),
    ]
