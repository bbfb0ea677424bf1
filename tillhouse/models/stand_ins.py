"""Deterministic text model stubs that let every job run offline.

Replies are derived only from the prompt and use a reasoning model's content block format.
"""

import hashlib
import json
import re
import sys

from pyspark import cloudpickle

from tillhouse.functions.codes import REGION_ALIASES
from tillhouse.models.generation import TextModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCT_METRICS_SQL = """
SELECT {group}, round(sum(total_sales), 2) AS sales, round(sum(total_profit), 2) AS profit,
       round(sum(total_quantity), 2) AS quantity
FROM agg_product_region_monthly
WHERE {filters}
GROUP BY {group} {ending}"""

_PRODUCT_NAME_FILTER = """product_id IN (
  SELECT product_id FROM dim_product
  WHERE arrays_overlap(split(lower(concat_ws(' ', {columns})), '[ ,]+'), split('{words}', ' ')))"""

_VENDORS_BY_NAME_SQL = """
SELECT DISTINCT vendor_id, vendor_name, vendor_gross_sales, vendor_refunds, refund_to_sales_ratio
FROM agg_vendor_return_rate
WHERE contains('{words}', trim(regexp_replace(lower(vendor_name), r'(?U)\\W+', ' ')))
ORDER BY vendor_id, vendor_name"""

_WORST_VENDOR_SQL = """
SELECT vendor_id, vendor_name, refund_to_sales_ratio
FROM agg_vendor_return_rate
ORDER BY refund_to_sales_ratio DESC, vendor_id, vendor_name LIMIT 1"""

_SLOW_MOVERS_SQL = """
SELECT region_name, product_id, sales, quantity FROM (
  SELECT *, percent_rank() OVER (PARTITION BY region_name ORDER BY sales, quantity) AS place
  FROM (SELECT region_name, product_id, round(sum(total_sales), 6) AS sales,
               round(sum(total_quantity), 6) AS quantity
        FROM agg_product_region_monthly WHERE {filters} GROUP BY region_name, product_id))
WHERE place <= 0.2 ORDER BY region_name, sales, product_id"""

_TOP_CATEGORIES_SQL = """
SELECT category, round(sum(total_sales), 2) AS sales
FROM agg_product_region_monthly
JOIN (SELECT product_id, min(coalesce({columns})) AS category FROM dim_product GROUP BY product_id)
USING (product_id)
WHERE {filters}
GROUP BY category ORDER BY sales DESC, category LIMIT 10"""

# Maps product question patterns to the query's GROUP BY column and trailing clauses.
_PRODUCT_QUESTION_PATTERNS = {
    "barely moving|slow": ("product_id", "ORDER BY sales, product_id LIMIT 10"),
    "earn most|best": ("product_id", "ORDER BY profit DESC, product_id LIMIT 10"),
    "lose money|loss": ("product_id", "HAVING profit < 0 ORDER BY profit, product_id"),
    "how did": ("region_name", "ORDER BY region_name"),
}


def _blocks(text: str) -> list[dict]:
    reasoning = {
        "type": "reasoning",
        "summary": [{"type": "summary_text", "text": "Stand-in."}],
    }
    return [reasoning, {"type": "text", "text": text}]


def _humanize_column_name(column_name: str) -> str:
    """Convert a column name to words, dropping parts with digits that could be read as values."""
    return " ".join(filter(str.isalpha, column_name.split("_")))


def _restate_facts(
    facts: str, temperature: float, max_tokens: int, system: str
) -> list[dict]:
    if facts.startswith("{"):
        values, _ = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode(facts)
        pairs = [
            (name, value) for name, value in values.items() if isinstance(value, str)
        ]
    else:
        pairs = re.findall(r"^(\w+): (.*)$", facts, re.MULTILINE)
    sentences = [
        f"The {_humanize_column_name(name)} is {value}." for name, value in pairs
    ]
    return _blocks(" ".join(sentences) or "There are no figures to report.")


def _quote_best_document(
    facts: str, temperature: float, max_tokens: int, system: str
) -> list[dict] | str:
    best_document = facts.partition("\n\n")[0].strip()
    return best_document and _blocks(f"The closest document says: {best_document}")


def _fingerprint_prompt(prompt: str, temperature: float, max_tokens: int) -> list[dict]:
    return _blocks(f"{len(prompt)}:{hashlib.sha256(prompt.encode()).hexdigest()}")


def _draft_sql(
    question: str, temperature: float, max_tokens: int, system: str
) -> list[dict] | str:
    words = " ".join(re.findall(r"\w+", question.lower()))
    if re.search("vendor.* highest (return|refund) rate", words):
        return _blocks(_WORST_VENDOR_SQL)
    if re.search("refund|keep buying", words):
        return _blocks(_VENDORS_BY_NAME_SQL.format(words=words))
    filters = ["true"]
    if regions := [
        f"'{region}'" for region in REGION_ALIASES if region.lower() in words.split()
    ]:
        filters.append(f"region_name IN ({', '.join(regions)})")
    if month := re.search(r"\d{4}-\d\d", question):
        filters.append(f"year_month = '{month[0]}'")
    category_cols = sorted(
        re.findall(r"\b(categories|category|sub_category) string", system)
    )
    if "products are slow" in words:
        return _blocks(_SLOW_MOVERS_SQL.format(filters=" AND ".join(filters)))
    if re.search("(top|best).* categories", words):
        columns = ", ".join([*category_cols, "'unknown'"])
        return _blocks(
            _TOP_CATEGORIES_SQL.format(columns=columns, filters=" AND ".join(filters))
        )
    columns = ", ".join(["product_name", *category_cols])
    filters.append(_PRODUCT_NAME_FILTER.format(columns=columns, words=words))
    for pattern, (group_col, suffix) in _PRODUCT_QUESTION_PATTERNS.items():
        if re.search(pattern, words):
            where = " AND ".join(filters)
            return _blocks(
                _PRODUCT_METRICS_SQL.format(
                    group=group_col, filters=where, ending=suffix
                )
            )
    return ""


# Restates each fact in the prompt as a sentence.
RESTATE_FACTS = TextModel.in_process(_restate_facts)

# Quotes the first document of the prompt's context.
QUOTE_BEST_DOCUMENT = TextModel.in_process(_quote_best_document)

# Returns the prompt's length and SHA-256, to verify that each prompt arrived intact.
FINGERPRINT = TextModel.in_process(_fingerprint_prompt)

# Fills in a SQL template chosen by keyword, or returns an empty reply if none matches.
DRAFT_SQL = TextModel.in_process(_draft_sql)
