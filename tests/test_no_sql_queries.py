"""Queries without reference SQL, checked against brute-force Python versions or
exact counts within their allowed error."""

import html as htmllib
import re
import unicodedata
from collections import defaultdict

from conftest import duck_for

from rowforge.plans import analytics, credits, titles
from rowforge.sources.dumps import STAGED_SQL


def test_duplicate_title_names_brute_force(spark, odd):
    con = duck_for(odd)
    rows = con.execute(titles.TITLE_TABLE_SQL).fetchall()
    types = dict((i, n) for i, n in con.execute(titles.TITLE_TYPE_DIM_SQL).fetchall())
    groups = defaultdict(list)
    for title_id, type_id, primary, _, _, start, _, _ in rows:
        if primary is None or start is None:
            continue
        key = " ".join(unicodedata.normalize("NFC", primary).casefold().split())
        groups[(types.get(type_id), start, key)].append(title_id)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.type_name, r.start_year, r.match_key): r.title_ids
           for r in analytics.duplicate_title_names(spark, odd).collect()}
    assert got == want


def test_match_key_laws(spark):
    # Case, spacing and composed versus decomposed accents do not matter.
    df = spark.createDataFrame([("Café  Noir",), (" CAFÉ noir ",), ("café noir",)], "t string")
    keys = {r.k for r in df.select(analytics.match_key("t").alias("k")).collect()}
    assert keys == {"café noir"}


def _credit_pairs_sql():
    return ("WITH " + STAGED_SQL["title_principals"] + ", " + credits.CATEGORY_DIM_CTE + ", "
            + credits.JOB_DIM_CTE + ", " + credits.CREDIT_CTE)
