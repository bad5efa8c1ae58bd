"""The document manifest against one built in plain loops."""

import hashlib

from pyspark.sql import functions as F

from lambdacart.llm import manifest
from tests.llm import corpus


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def climb(tree, i, node):
    siblings = []
    for level in tree[:-1]:
        run, at = level[i - i % 16:i - i % 16 + 16], i % 16
        siblings += run[:at] + run[at + 1:]
        node, i = sha(*run[:at], node, *run[at + 1:]), i // 16
    return siblings, node


def audited(docs):
    """The library's answer for ``docs``, whose column ``now`` is the text as found."""
    found = manifest.digest_of([*manifest.FIELDS[:-1], F.col("now")])
    return manifest.audit(docs, found).withColumn("siblings", manifest.siblings_of(F.col("proof"))).collect()


def test_audit_equals_plain_loops(spark):
    # One source has 600 documents (three levels), others a few or one; some texts are changed.
    data = [(i, f"text é {i}", "en", None if i % 50 == 0 else "big" if i % 9 else f"s{i % 23}", i) for i in range(700)]
    docs = corpus.frame(spark, data + [(900, None, None, "alone", None)]).withColumn(
        "now", F.when(F.col("doc_id") % 10 == 3, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    groups = {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, s))
    trees = {s: levels([leaf(r, r.text) for r in groups[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    want = {}
    for k, s in enumerate(names):
        for i, row in enumerate(groups[s]):
            inner, node = climb(trees[s], i, leaf(row, row.now))
            outer, node = climb(top, k, node)
            want[row.doc_id] = (trees[s][0][i], trees[s][-1][0], top[-1][0], "".join(inner + outer), node)
    got = audited(docs)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings, r.folded_root) for r in got} == want
    assert all(r.verified == (r.doc_id % 10 != 3) for r in got) and len(got) == 701


def test_audit_of_odd_tables(spark):
    rows = [(None, "a", None, None, None)] * 40 + [(1, "b", None, None, None)] * 3
    docs = corpus.frame(spark, rows).withColumn("now", F.col("text")).withColumn("tree", F.lit(1)).withColumn("at", F.lit(2))
    got = audited(docs)
    assert len(got) == 43 and all(r.verified for r in got)
    assert audited(docs.limit(0)) == []
    only = audited(docs.where("doc_id = 1").limit(1))
    assert only[0].leaf == only[0].root == only[0].folded_root and only[0].proof == []
