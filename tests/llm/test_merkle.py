"""The manifest against a Merkle tree built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if row[name] is None else str(row[name]) for name in merkle.FIELDS]
    return h(*["-" if x is None else f"{len(x.encode())}:{x}" for x in values])


def tree(nodes, fanout):
    """The root, and each leaf's siblings level by level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for number, at in enumerate(place):
            run = at // fanout * fanout
            proofs[number].append("".join(nodes[run:at] + nodes[at + 1:run + fanout]))
        nodes = [h(*nodes[x:x + fanout]) for x in range(0, len(nodes), fanout)]
        place = [x // fanout for x in place]
    return nodes[0], proofs


def expected(rows, fanout=2):
    branches = {}
    for row in rows:
        branches.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    names = sorted(branches, key=lambda x: (x is not None, (x or "").encode()))
    grown = {name: tree([x[2] for x in sorted(branches[name])], fanout) for name in names}
    root, upper = tree([grown[name][0] for name in names], fanout)
    return sorted((own[2], grown[name][0], root, h(*proof, *over)) for name, over in zip(names, upper) for own, proof in zip(sorted(branches[name]), grown[name][1]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(x, f"text {x} é", ["de", "en", "é", None][min(x % 7, 3)], "web", x) for x in range(61)]
    rows += [(5, None, "", None, None), (5, "", "", "a", 0), (None, "no id", "en", "b", 1), (7, "twice", "en", "c", 2), (7, "twice", "en", "c", 2), (99, "x" * 200_000, "zh", "d", 3)]
    # Extra columns with the names that the operator gives to its own.
    return spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit(1)).withColumn("_node", F.lit("x")).withColumn("root", F.lit(2)).repartition(5)


@pytest.mark.parametrize(("fanout", "block_nodes"), [(2, 1024), (2, 4), (3, 3), (2, 2)])
def test_manifest_equals_a_plain_tree(spark, docs, fanout, block_nodes):
    found = merkle.manifest(spark, docs, fanout=fanout, block_nodes=block_nodes, carry=["source"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "source"]
    got = found.select("leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.folded(F.col("leaf"), F.col("proof")).alias("folded"), merkle.folded(F.lit("0" * 64), F.col("proof")).alias("other")).collect()
    assert sorted(tuple(row)[:4] for row in got) == expected(docs.collect(), fanout)
    assert all(row["folded"] == row["root"] != row["other"] for row in got)


def test_one_row_is_its_own_root_and_none_has_no_root(spark, docs):
    one = merkle.manifest(spark, docs.where("doc_id = 99")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert merkle.manifest(spark, docs.limit(0)).count() == 0
