"""Repeated passages, shared lines and near duplicates against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from tidemark.llm import jobs, repeats
from tidemark.llm import near_duplicates as nd
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def without_repeats(rows):
    words = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, found in words:
        for i in range(len(found) - 12):
            key = tuple(found[i : i + 13])
            first[key] = min(doc_id, first.get(key, doc_id))
    result = []
    for doc_id, found in words:
        gone = {j for i in range(len(found) - 12) if first[tuple(found[i : i + 13])] < doc_id for j in range(i, i + 13)}
        result.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(result)


def without_lines(rows, least=5):
    blank = " \t\n\x0b\x0c\r"
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(blank))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 40 and len(holders[key(x)]) >= least and max(holders[key(x)]) != doc_id)]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result)


def groups(rows, width):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(lower(text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    find = lambda x: x if group[x] == x else find(group[x])
    ids = sorted(sets)
    numbers = {}
    arrays = {i: np.array(sorted(numbers.setdefault(x, len(numbers)) for x in sets[i])) for i in ids}
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 80 * large:
                common = len(np.intersect1d(arrays[a], arrays[b], assume_unique=True))
                if 100 * common >= 80 * (small + large - common):
                    x, y = sorted((find(a), find(b)))
                    group[y] = x
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def odd_rows():
    """Made-up texts: passages, lines and near copies shared by many documents, and odd values."""
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 4000, n)]
    passage, line = word(60), " ".join(word(14))
    rows = [(0, None), (1, ""), (2, " \t\n "), (3, "One"), (4, "one"), (5, "ÉCOLE École"), (6, "\n\n"), (7, "x " * 5000)]
    for i in range(10, 60):
        text = word(int(rng.integers(5, 200)))
        if i % 3 == 0:
            cut = int(rng.integers(0, 45))
            text[3:3] = passage[cut : cut + int(rng.integers(10, 40))]
        rows.append((i, " ".join(text) + (f"\n \t{line.upper() if i % 2 else line} \r\nshort" if i % 4 else "")))
    base = word(120)
    for i in range(100, 160):
        text = list(base)
        for at in rng.integers(0, 120, int(rng.integers(0, 8))):
            text[at] = "edited"
        rows.append((i, " ".join(text)))
    rows += [(i, rows[-1][1]) for i in range(200, 230)]
    return [rows[i] for i in rng.permutation(len(rows))]


def test_repeated_passages(docs_of):
    rows = odd_rows()
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(docs_of(rows)).collect())
    assert got == without_repeats(rows)


def test_more_parts_for_more_text_change_nothing(docs_of, monkeypatch):
    rows = [(i, " ".join(str((i % 5 * 31 + j) % 400) for j in range(60 + i))) for i in range(40)]
    monkeypatch.setattr(repeats, "PART_BYTES", 200)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(docs_of(rows)).collect()) == without_repeats(rows)


def test_shared_lines(docs_of):
    rows = odd_rows()
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs_of(rows, 7)).collect())
    assert got == without_lines(rows)
    assert sum(r[2] for r in got) > 20


def test_near_duplicates(docs_of):
    rows = odd_rows()
    for width in (2, 5):
        got = sorted(tuple(r) for r in near_duplicates(docs_of(rows), width).select("doc_id", "n_shingles", "component_id", "kept").collect())
        assert got == groups(rows, width)


def test_short_near_duplicates_at_the_limit(docs_of):
    """Made-up texts of six words and the same without the last one: four of five shingles, exactly 80 %."""
    rows = []
    for i in range(400):
        words = [f"p{i}w{j}" for j in range(6)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:5]))]
    apart = [r.doc_id for r in near_duplicates(docs_of(rows), 2).collect() if r.component_id != r.doc_id // 2 * 2]
    assert apart == []


def test_a_large_group_just_under_the_limit(docs_of, monkeypatch):
    """Made-up copies that differ from one text in a few words each: nearly no two are linked, but some pairs are."""
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 10_000)  # many blocks
    rng = random.Random(8)
    rows = []
    for i in range(300):
        words = [f"w{j}" for j in range(100)]
        for j in rng.sample(range(0, 100, 4), 6 if i % 20 else 4):
            words[j] = f"x{i}.{j}"
        rows.append((i, " ".join(words)))
    got = sorted(tuple(r) for r in near_duplicates(docs_of(rows), 2).collect())
    assert got == groups(rows, 2)
    assert 100 < len({r[2] for r in got}) < 300


def test_given_documents(spark, small_tables, small_documents):
    rows = list(small_documents.items())
    digest = lambda found: [(*r[:3], sha(r[3])) for r in found]
    assert sorted(map(tuple, jobs.repeated_passages(spark, small_tables).collect())) == digest(without_repeats(rows))
    assert sorted(map(tuple, jobs.shared_lines(spark, small_tables).collect())) == digest(without_lines(rows))
    assert sorted(map(tuple, jobs.near_duplicate_groups(spark, small_tables).collect())) == groups(rows, 2)


def test_empty_tables_and_repeated_rows(docs_of):
    for rows in ([], [(None, "a b c")], [(1, None)]):
        docs = docs_of(rows)
        assert remove_repeats(docs).count() == sum(r[0] is not None for r in rows)
        assert drop_repeated_lines(docs).count() == len(rows)
        found = near_duplicates(docs).collect()
        assert len(found) == len(rows) and all(r.kept for r in found)
    text = " ".join(f"w{i}" for i in range(30))
    same = docs_of([(1, text), (1, text), (2, text)])
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(same).collect()) == [(1, 0), (1, 0), (2, 30)]
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(same).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id, r.n_dropped) for r in drop_repeated_lines(same, least_documents=2).collect()) == [(1, 1), (1, 1), (2, 0)]
