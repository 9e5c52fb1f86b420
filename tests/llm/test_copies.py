"""Line, substring and near-copy removal against brute force on small texts."""

import random
from collections import Counter

import numpy as np
import pytest

from stockroom.llm import line_dedup, minhash, simhash, substring_dedup
from stockroom.llm.suffixes import common_prefixes, suffix_order
from tests.llm.conftest import PROSE


def cleaned(found):
    return sorted((r.doc_id is None, r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect())


def brute_lines(rows, least):
    keys = [[x.strip(" \t\n\r\x0b\f").lower() for x in (t or "").split("\n")] for _, t in rows]
    seen = Counter(k for own in keys for k in set(own) - {""})
    out = []
    for (doc, text), own in zip(rows, keys):
        kept = [x for x, k in zip((text or "").split("\n"), own) if seen[k] < least]
        out.append((doc is None, doc, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_common_lines_go_from_all_documents(docs, none, broadcast_bytes):
    settings = line_dedup.LineSettings(min_docs=2, broadcast_bytes=broadcast_bytes)
    table = line_dedup.count_references(docs)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert cleaned(line_dedup.drop_common_lines(docs, table, settings)) == brute_lines(rows, 2)
    assert line_dedup.drop_common_lines(none, table, settings).count() == 0
    assert line_dedup.drop_common_lines(docs, line_dedup.count_references(none), settings).where("n_dropped > 0").count() == 0


def test_deleting_documents_reverses_adding_them(docs):
    old, new = docs.where("doc_id < 6"), docs.where("doc_id >= 6")
    before, both = line_dedup.count_references(old), line_dedup.count_references(docs.where("doc_id is not null"))
    added = line_dedup.change_references(before, added=new)
    assert sorted(added.collect()) == sorted(both.collect())
    assert sorted(line_dedup.change_references(added, deleted=new).collect()) == sorted(before.collect())
    stored = line_dedup.build_filters(before, 2)
    filters = {r.shard: bytes(r.filter) for r in line_dedup.update_filters(stored, before, both, 2).collect()}
    keys = np.array([(r.key_high, r.key_low) for r in both.collect()])
    assert line_dedup.ShardedFilter(filters, 2).contains(keys).all()


def test_cuckoo_filter_keeps_and_forgets():
    keys = np.random.default_rng(3).integers(-2**63, 2**63 - 1, (5000, 2))
    own = line_dedup.CuckooFilter.of(keys[:4000])
    assert own.contains(keys[:4000]).all() and own.contains(keys[4000:]).sum() == 0
    own.delete(keys[:2000])
    assert own.contains(keys[2000:4000]).all() and own.contains(keys[:2000]).sum() == 0


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(0)
    for trial in range(300):
        data = np.tile(rng.integers(0, rng.integers(1, 5), int(rng.integers(1, 50))).astype(np.uint8), 1 + trial % 3)
        text = data.tobytes()
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_order(data, 10**9).tolist() == expected
        shared = common_prefixes(data, np.array(expected), 5)
        for a, b in zip(expected, expected[1:]):
            n = next((n for n in range(5) if max(a, b) + n >= len(text) or text[a + n] != text[b + n]), 5)
            assert min(shared[b], 5) == n


@pytest.mark.parametrize("gathered", [1000, 1])
def test_repeated_strings_go_everywhere(docs, none, folder, gathered):
    settings = substring_dedup.RepeatSettings(window=60, gathered=gathered)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 60] for _, t in rows for i in range(len(t) - 59))
    expected = []
    for doc, text in rows:
        gone = {j for i in range(len(text) - 59) if seen[text[i:i + 60]] > 1 for j in range(i, i + 60)}
        expected.append((len(text), len(gone), len([j for j in gone if j - 1 not in gone]),
                         bytes(b for j, b in enumerate(text) if j not in gone)))
    found = substring_dedup.remove_repeats(docs, folder, settings).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert substring_dedup.remove_repeats(none, f"{folder}-none", settings).count() == 0


@pytest.mark.parametrize("searches", [20_000, 3])
def test_linked_fingerprints_form_groups(spark, folder, searches):
    rng = random.Random(2)
    marks = [0, 0, -1]
    for _ in range(12):
        marks.append(rng.getrandbits(64) - 2**63)
        marks += [marks[-1] ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(4)]
    table = spark.createDataFrame(list(enumerate(marks)), "doc_id bigint, fingerprint bigint")
    root = list(range(len(marks)))
    for _ in marks:
        root = [min(root[j] for j, b in enumerate(marks) if ((a ^ b) & 2**64 - 1).bit_count() <= 4) for a in marks]
    found = simhash.group(table, folder, simhash.SimHashSettings(searches=searches)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_near_copies_of_odd_rows(docs, none, folder):
    found = {r.doc_id: r for r in simhash.group(simhash.fingerprints(docs), folder).collect()}
    assert len(found) == docs.select("doc_id").distinct().count()
    assert found[1].component_id == 0 and found[3].fingerprint == found[4].fingerprint == 0
    assert simhash.group(simhash.fingerprints(none), f"{folder}-none").count() == 0


def test_fingerprints_estimate_likeness(docs, none):
    rng = random.Random(4)
    words = [f"w{rng.randrange(5000)}" for _ in range(1200)]
    half = words[:900] + [f"v{i}" for i in range(300)]
    sets = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (words, half)]
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    marks = [minhash.fingerprint(" ".join(x)) for x in (words, half)]
    assert abs(minhash.likeness(*marks) - exact) < 0.12
    assert minhash.likeness(minhash.fingerprint("one"), minhash.fingerprint("two")) < 0.3
    assert minhash.likeness("", "") == 1 and minhash.likeness("", marks[0]) == 0
    found = {r.doc_id: r.text_fingerprint for r in minhash.fingerprints(docs).collect()}
    assert found[0] == found[1] == minhash.fingerprint(PROSE) and found[3] == found[4] == ""
    assert minhash.fingerprints(none).count() == 0
