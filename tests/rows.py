"""Building small raw feeds for tests: every column text, unspecified columns NULL."""

from __future__ import annotations

from supplylens.operators import MappingRules
from supplylens.plans import staging
from supplylens.sources import RAW_COLUMNS, raw_schema


def raw(spark, table: str, *rows: dict):
    cols = RAW_COLUMNS[table]
    unknown = {k for row in rows for k in row} - set(cols)
    assert not unknown, unknown
    data = [tuple(row.get(c) for c in cols) for row in rows]
    return spark.createDataFrame(data, raw_schema(table))


def rules(spark, *rows: tuple[str, str, str]):
    """Active mapping rules from (mapping_type, raw_value, standard_value) triples."""
    taxonomy = raw(spark, "taxonomy_lookup_raw", *[
        {"mapping_type": t, "raw_value": r, "standard_value": s, "domain": "global", "active_flag": "Y"}
        for t, r, s in rows
    ] or [{"mapping_type": "none", "raw_value": "", "standard_value": "", "active_flag": "N"}])
    return MappingRules(staging.clean_taxonomy(taxonomy))
