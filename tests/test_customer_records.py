"""Likely duplicates among customer records, and erased names, over made-up customers."""

import random
import unicodedata
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
from helpers import source

from starload.operators.components import connected_components
from starload.plans import dimensions, erasure, pipeline
from starload.plans.duplicate_customers import comparable_name, duplicate_customers, remainders
from starload.session import scratch_folder

T0 = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def _errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _compared(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return " ".join("".join(c if c.isalnum() else " " for c in plain).split())


def _groups(records):
    """The groups by comparing every pair of records."""
    names = {r: _compared(n) for r, n in records if n is not None and len(_compared(n)) >= 10}
    group = {r: {r} for r in names}
    for a in names:
        for b in names:
            if a < b and group[a] is not group[b] and abs(len(names[a]) - len(names[b])) < 3 and _errors(names[a], names[b]) <= 2:
                group[a] |= group[b]
                for r in group[b]:
                    group[r] = group[a]
    return {(r, min(g), len(g)) for r, g in group.items() if len(g) > 1}


def _misspelt(rng, name, errors):
    for _ in range(errors):
        at, kind = rng.randrange(len(name) + 1), rng.randrange(3)
        name = name[:at] + rng.choice(["", "x", "é"]) * (kind < 2) + name[at + (kind > 0):]
    return name


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    records = [("n", None), ("e", ""), ("s1", "Casa Lima"), ("s2", "Casa Lima"), ("t1", "Padaria São João"), ("t2", "PADARIA  SAO-JOAO."), ("t2x", "padaria sao joao")]
    for length in [10, 11, 12, 13, 25, 38, 39, 40, 41, 42, 43, 90, 400] * 3:
        name = "Mercado " + "".join(rng.choice("abcdeéí ") for _ in range(length - 8))
        for copy in range(5):
            records.append((f"{len(records)}", name))
            name = _misspelt(rng, name, rng.randrange(1, 4))
    got = duplicate_customers(spark.createDataFrame(records, "record string, legal_name string"), scratch_folder(spark, "alike"))
    expected = _groups(records)
    assert len(expected) > 50 and {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_no_records_and_comparable_names(spark):
    empty = spark.createDataFrame([], "record string, legal_name string")
    assert duplicate_customers(empty, scratch_folder(spark, "alike")).collect() == []
    names = spark.createDataFrame([(" ÁGUA & Cia. nº 12 ",), ("...",), (None,)], "name string")
    assert [r[0] for r in names.select(comparable_name(names["name"])).collect()] == ["agua cia nº 12", "", None]


def test_usual_names_have_few_remainders(spark):
    names = [("1", "mercado lica lhorota s a"), ("2", "distribuidora fati talatovi"), ("3", "padaria tera sali ltda"), ("4", "aaaaaaaaaa")]
    listed = remainders(spark.createDataFrame(names, "first string, name string")).collect()
    assert len(listed) < 150 * 3
    assert sum(r["first"] == "4" for r in listed) == 3


def test_components_of_text_nodes(spark):
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("y", "x"), ("z", "z")]
    found = connected_components(spark.createDataFrame(edges, "a string, b string"), scratch_folder(spark, "links"))
    assert dict(map(tuple, found.collect())) == {"b": "a", "c": "a", "d": "a", "y": "x"}


def _entry(log_id, customer, op, name, hours=0):
    return (log_id, customer, op, T0 + timedelta(hours=hours), name, f"{name} trade", None, 1)


def _deletions(spark):
    """Customer 1 is deleted; 2 was, but is back in the log, 3 in the records; 4 has a name that is too long."""
    log = [
        _entry(1, 1, "I", "Secret A"), _entry(2, 1, "U", "Secret B", 1), _entry(3, 1, "D", "Secret B", 2),
        _entry(4, 2, "D", "Kept", 1), _entry(5, 2, "I", "Kept", 2), _entry(6, 3, "D", "Kept", 1),
        _entry(7, 4, "I", 'Secret "C\\" ' + "x" * 200), _entry(8, 4, "D", "Secret D", 1),
    ]
    prior = [(c, f"{'Secret' if c in (1, 4) else 'Kept'} {c}", None if c == 1 else "Secret" if c == 4 else "Kept", None, True) for c in (1, 2, 3, 4)]
    return source(spark, erp_person_log=log, erp_person=[(3, "Kept", None, None, 1)], dw_customer_prior=prior)


def _files_with(folder, word):
    return [p for p in Path(folder.removeprefix("file:")).rglob("*.parquet") if word in str(pq.ParquetFile(p).read().to_pylist())]


def _load(wh, src, gone=None):
    prior = src.dw_customer_prior if gone is None else erasure.without_names(src.dw_customer_prior, gone)
    wh.write_version("dim_customer", prior, "prior")
    customers = dimensions.dim_customer(src, dimensions.known_activities(src))
    pipeline.load_dimension(wh, "dim_customer", customers, "upsert")
    pipeline.load_customer_history(wh, src, dimensions.known_activities(src), "history", gone)


def test_names_of_deleted_customers_are_never_stored(spark):
    src = _deletions(spark)
    gone = erasure.deleted_customers(src)
    assert {r[0] for r in gone.collect()} == {1, 4}
    wh = pipeline.open_warehouse(spark, scratch_folder(spark, "warehouse"))
    _load(wh, src, gone)
    assert not _files_with(wh.root, "Secret") and _files_with(wh.root, "Kept")
    rows = {(r["table_name"], r["customer_id"], r["version"], r["legal_name"], r["trade_name"]) for r in erasure.rows_of(wh, gone).collect()}
    # Both versions of customer 1 stay apart, though nothing but their names differed.
    assert rows == {
        ("dim_customer", 1, None, "", ""), ("dim_customer", 4, None, "", ""), ("dim_customer_history", 1, 1, "", ""), ("dim_customer_history", 1, 2, "", ""),
    }
    assert wh.read("quarantine").count() == 2
    assert erasure.erase_names(wh, gone, "again") == []


def test_names_stored_earlier_are_taken_out_once(spark):
    src = _deletions(spark)
    gone = erasure.deleted_customers(src)
    wh = pipeline.open_warehouse(spark, scratch_folder(spark, "warehouse"))
    _load(wh, src)
    before = {t: wh.read(t).count() for t in ("dim_customer", "dim_customer_history", "quarantine")}
    assert erasure.erase_names(wh, gone, "erase") == list(before)
    assert {t: wh.read(t).count() for t in before} == before
    assert not [f for t in before for folder in wh.live_folders(t) for f in _files_with(folder, "Secret")]
    assert {r["legal_name"] for r in wh.read("dim_customer").where("customer_id IN (2, 3)").collect()} == {"Kept 2", "Kept"}
    assert erasure.erase_names(wh, gone, "again") == []
