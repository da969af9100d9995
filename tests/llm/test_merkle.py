"""The Merkle manifest against a plain recursive build, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

from rotapanel.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    texts = ["-" if v is None else str(v) for v in values]
    return digest("".join(t if v is None else f"{len(t.encode())}:{t}" for t, v in zip(texts, values)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the siblings on its way, in order."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 3):
            run = range(first, min(first + 3, len(nodes)))
            for own in run:
                for i in under[own]:
                    siblings[i] += [nodes[k] for k in run if k != own]
        under = [sum(under[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(rows):
    """{doc_id: (leaf, subroot, root, digest of the proof)} by plain recursion."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        ids = sorted(r[0] for r in rows if r[1] == source)
        leaves = [plain_leaf(next(r for r in rows if r[0] == i)) for i in ids]
        trees[source] = ids, leaves, *plain_tree(leaves)
    root, outer = plain_tree([trees[s][2] for s in sources])
    out = {}
    for source, beyond in zip(sources, outer):
        ids, leaves, subroot, siblings = trees[source]
        out |= {i: (leaf, subroot, root, digest("".join(own + beyond))) for i, leaf, own in zip(ids, leaves, siblings)}
    return out


def documents(spark, sizes):
    rows = []
    for source, size in sizes.items():
        rows += [(len(rows) + i, source, None if i % 5 else "en", i, None if i % 7 == 1 else f"té xt\n{i}") for i in range(size)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)


@pytest.mark.parametrize(
    "sizes",
    [{"only": 1}, {"a": 1, None: 1, "é": 1, "b": 1}, {"hot": 40, None: 3, "": 4, "z": 1, "y": 9, "x": 10}],
    ids=["one row", "one row each", "uneven"],
)
@pytest.mark.parametrize("levels", [1, 2, merkle.LEVELS])
def test_equals_plain_recursion(spark, sizes, levels):
    rows, table = documents(spark, sizes)
    found = merkle.manifest(table, levels=levels).withColumn("siblings", merkle.siblings_digest(merkle.F.col("proof"))).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r["verified"] for r in found)


@pytest.fixture()
def many_partitions(spark):
    """Small partitions stay apart, as those of large tables do."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_changed_rows_do_not_verify(spark, many_partitions):
    _, table = documents(spark, {"a": 20, "b": 2})
    table = table.withColumn("back", merkle.F.translate("text", "\n", "")).withColumn("root", merkle.F.lit("own column"))
    found = merkle.manifest(table, received={"text": "back"}).join(table.select("doc_id", "text"), "doc_id").collect()
    assert all(r["verified"] == (r["text"] is None) for r in found) and len(found) == 22


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "w"), (None, "a", None), (2, None, "x" * 100_000)]
    table = spark.createDataFrame(rows, "id long, part string, text string")
    build = lambda t: merkle.manifest(t, "id", "part", ("id", "text")).collect()
    assert len(build(table)) == 5 and all(r["verified"] for r in build(table))
    assert len({r["root"] for r in build(table) + build(table.repartition(3))}) == 1
    assert build(table.limit(0)) == []
