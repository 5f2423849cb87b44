"""Change feed, reposts, skills and the employer register, compared with plain versions in Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from labourwatch.operators import versions as V
from labourwatch.operators.percentiles import medians_of_others
from labourwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def versions(spark, sf001):
    """The normalised versions of every vacancy with their documents, in order."""
    log = V.mart_versions(read_table(spark, sf001, "vacancy_versions"), read_table(spark, sf001, "status_map"), payload=F.col("payload"))
    found = defaultdict(dict)
    for row in log.collect():
        found[row["vacancy_id"]][row["event_ts"], row["id"]] = row
    return {vacancy: [rows[k] for k in sorted(rows)] for vacancy, rows in found.items()}


def plain(text):
    return re.sub(r"\s+", " ", text or "").strip().lower()


def plain_register(documents):
    """documents: (vacancy, order, company). Sets that share an identifier are joined until nothing changes."""
    kinds = ("inn", "companycode", "id")
    ids = [({(k, str(c[kind])) for k, kind in enumerate(kinds) if c.get(kind) not in (None, "")}, v, order, c.get("name")) for v, order, c in documents]
    owner = {node: node for nodes, *_ in ids for node in nodes}
    changed = True
    while changed:
        changed = False
        for nodes, *_ in ids:
            least = min((owner[n] for n in nodes), default=None)
            for n in nodes:
                changed |= owner[n] != least
                owner[n] = least
    names, vacancies = {}, defaultdict(set)
    for nodes, vacancy, order, name in sorted(ids, key=lambda row: row[2]):
        for root in {owner[n] for n in nodes}:
            vacancies[root].add(vacancy)
            names[root] = name if name and name.strip() else names.get(root)
    return {(kinds[k], value, f"{kinds[root[0]]}:{root[1]}", names[root], len(vacancies[root])) for (k, value), root in owner.items()}


def new_versions(tables):
    return tables.read("vacancy_versions", lambda part: part != "stored").count()


def test_medians_of_few_others(spark):
    rows = [(1, "a", 5.0), (2, "a", 5.0), (3, "a", 7.0), (4, "a", None), (5, "b", 1.0), (6, "b", None), (7, "c", None)]
    frame = medians_of_others(spark.createDataFrame(rows, "n int, g string, pay double"), ["g"], "pay", "m")
    assert {r["n"]: r["m"] for r in frame.collect()} == {1: 6.0, 2: 6.0, 3: 5.0, 4: 5.0, 5: None, 6: 1.0, 7: None}
