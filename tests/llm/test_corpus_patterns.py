"""Periodic runs, spelling variants and personal data, each against a plain version that looks at everything."""

import hashlib
import random
import re
from collections import Counter

from tidemark.llm import periodic_runs, personal_data, spelling


def all_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                run = words[start : start + length]
                if not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs(docs_of):
    rng = random.Random(5)
    rows = [(None, None), (1, ""), (1, " \n"), (2, "a " * 6), (2, "a " * 5), (3, "a b " * 4 + "c"), (None, "x y z " * 2000)]
    for i in range(10, 160):
        words = []
        while len(words) < 300:
            period = [rng.choice("abcdefgh"[: rng.choice([2, 8])]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33]))]
            words += (period * 9)[: rng.randint(1, 9 * len(period))]
        rows.append((i, " ".join(words)))
    got = sorted(map(tuple, periodic_runs.run_digests(periodic_runs.collapse_runs(docs_of(rows))).collect()), key=str)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 5000 else [(0, len(words), 3)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        milli = length and 1000 * length // period
        left = " ".join(word for i, word in enumerate(words) if i not in dropped)
        expected.append((doc_id, len(runs), start, length, period, milli, sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(left)))
    assert got == sorted(expected, key=str)
    assert sum(row[1] for row in got) > 300


def test_a_long_text_with_one_long_run(docs_of):
    text = " ".join([f"w{i}" for i in range(30_000)] * 5)
    row = periodic_runs.collapse_runs(docs_of([(1, text)])).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 150_000, 30_000)]
    assert row["text"] == text[: len(text) // 5]


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def test_spelling_variants(docs_of, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 60)  # several cells for each length
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words[: rng.choice([8, 40, 400])]) for _ in range(60)) for _ in range(150)]
    texts = [text.upper().replace("É", "é") if i % 3 else text for i, text in enumerate(texts)]
    counts = Counter(word for text in texts for word in re.findall("[a-zé]{6,}", text.lower()))
    counts = {word: n for word, n in counts.items() if n >= 5}
    near = {word: [x for x in edits(word, "abcé") if x in counts] for word in counts}
    best = {word: min(near[word], key=lambda x: (-counts[x], x), default=None) for word in counts}
    forms = {word: x for word, x in best.items() if x and counts[x] >= 5 * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = [(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word))) for word, n in counts.items()]
    got = spelling.spelling_variants(docs_of([*enumerate(texts), (None, None), (7, ""), (7, "1 2 _")]))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert forms and len({row[2] for row in expected}) < len(expected)


def test_no_frequent_words(docs_of):
    assert spelling.spelling_variants(docs_of([(1, "seldom words only"), (2, None)])).count() == 0
    assert spelling.spelling_variants(docs_of([(1, "x")]).limit(0)).count() == 0


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def test_personal_data_by_pattern(docs_of):
    """The addresses and numbers are made up for the test."""
    rng = random.Random(3)
    bits = ["a@b.c", "@", ".", "1.2.3.4", "256.1.1.1", " ", "-", "+1 ", "(", "4111 1111 1111 1111", "5", "0", "x", "_", "é", "\n", "%", "😀", "+44 20 7946 0958"]
    rows = [(i // 2, "".join(rng.choice(bits) for _ in range(rng.randint(0, 30)))) for i in range(1500)] + [(None, None), (3, ""), (4, "a@b.c, " * 3000), (None, "7" * 2000)]
    expected = []
    for doc_id, text in rows:
        found = {kind: [(m.start(), list(PLAIN).index(kind), m.end()) for m in re.finditer(pattern, text or "") if valid(m[0])] for kind, (pattern, valid) in PLAIN.items()}
        listed = ",".join(f"{list(PLAIN)[rank]}:{start}:{end}" for start, rank, end in sorted(sum(found.values(), [])))
        expected.append((doc_id, *map(len, found.values()), hashlib.sha256(listed.encode()).hexdigest(), listed))
    got = personal_data.span_digests(personal_data.sanitise(docs_of(rows)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert got.where("n_email > 100").count() == 1


def test_words_that_reveal_a_person(docs_of):
    """A made-up name always stands near one made-up address; other words there are common everywhere."""
    common = ["please", "write", "about", "garden", "summer", "letters"]
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice(common) for _ in range(12))
    rows = [(i, f"{filler()} Quillfeather {filler().split()[0]} q.f@mail.example {filler()}") for i in range(6)]
    rows += [(10 + i, f"{filler()} copied Zanzibar z@mail.example") for i in [0] * 5]  # one text five times proves nothing
    rows += [(20, f"{filler()} Quillfeather was here"), *((30 + i, filler()) for i in range(200))]
    rows[7:11] = [(i, rows[6][1]) for i in range(11, 15)]
    got = {row["doc_id"]: row for row in personal_data.sanitise(docs_of(rows)).collect()}
    term = personal_data.KINDS.index("term")
    assert {doc_id for doc_id, row in got.items() if any(span["rank"] == term for span in row["spans"])} == {0, 1, 2, 3, 4, 5, 20}
    assert got[20]["text"].endswith("[term] was here")
    assert "[email]" in got[0]["text"] and "q.f@mail.example" not in got[0]["text"]
    assert "Zanzibar [email]" in got[12]["text"]
