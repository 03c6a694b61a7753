"""Personal data, secrets and license notices against plain Python versions.

All addresses, numbers and credentials here are made up for the tests.
"""

import random
import re

from plain import words
from sentinela.llm import licenses, personal_data, secrets

ALNUM = "[A-Za-z0-9-]+"


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


PERSONAL = {
    "email": (rf"[A-Za-z0-9._%+-]+@{ALNUM}(\.{ALNUM})+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(c.isdigit() for c in m[0]) <= 15),
}


def noise(pieces, seed, texts=400, length=50):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(length)) for _ in range(texts)]


def test_personal_data(table, odd_texts):
    pieces = ["a", "b@", "@", "c.d", "1", "2.", "4242", "-", " ", "+1", "é", "_", "%", "(", "255.", "x@y.zz", "4111111111111111"]
    texts = odd_texts + noise(pieces, 1) + ["x@y.com " * 5_000, "+1((((" * 5_000]
    found = personal_data.find_personal_data(table(enumerate(texts), clashes=True)).select("doc_id", "personal_data").collect()
    assert len(found) == len(texts)
    for r in found:
        got = [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in PERSONAL]
        assert got == [(kind, m.start(), m.end()) for kind, (pattern, valid) in PERSONAL.items()
                       for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(m)]


def test_checksums_and_context(table):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB83 WEST 1234 5698 7654 32", "my ssn is 123-45-6789", "no. 123-45-6789"]
    rows = personal_data.find_personal_data(table(enumerate(texts))).select("doc_id", "personal_data").collect()
    assert {r.doc_id: [s.kind for s in r.personal_data] for r in rows} == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}
    assert personal_data.find_personal_data(table([])).count() == 0


def test_account_numbers_before_capitals(table):
    spanish, belgian, british = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{spanish} BIC CAIXESBB", f"{belgian} AND {spanish} {british} OK", f"{spanish.replace(' ', '')} BIC", f"{belgian}, x"]
    rows = personal_data.find_personal_data(table(enumerate(texts))).select("doc_id", "personal_data").collect()
    assert {r.doc_id: [s.value for s in r.personal_data if s.kind == "iban"] for r in rows} == {
        0: [spanish], 1: [belgian, spanish, british], 2: [spanish.replace(" ", "")], 3: [belgian]}


def test_secrets(spark, table, odd_texts):
    forms = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        lambda m: len(m[1]) >= 12),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    pieces = ["Token", "api_key", "secret", "=", ": ", '"', "AKIA", "ABCDEFG1", "deadbeef", "0123", " ", "xyz", "é", "."]
    texts = odd_texts + noise(pieces, 2, length=25)
    words_ = [("the quick brown fox_jumps over lazy-dogs settings_file value2".split()[i % 8], False) for i in range(400)]
    samples = secrets.random_strings(spark, 2000).union(spark.createDataFrame(words_, "value string, random boolean"))
    ratios = secrets.fit_ratios(samples)
    rows = secrets.find_secrets(table(enumerate(texts), clashes=True), ratios).select("doc_id", "secrets").collect()
    for r in rows:
        want = sorted((m.start(), rank, m.end()) for rank, (kind, (pattern, valid)) in enumerate(forms.items())
                      for m in re.finditer(pattern, texts[r.doc_id] or "", re.I if kind == "assign" else 0) if valid(m))
        assert [(s.start, s.rank, s.end) for s in r.secrets if s.kind != "random"] == want
    plain = [(1, "key 9fQx2LmZ7vKpT4sWbN8rYc3J"), (2, "the settings_file_value2 over lazy-dogs")]
    got = secrets.find_secrets(table(plain), ratios).select("doc_id", "secrets").collect()
    assert {r.doc_id: [s.value for s in r.secrets] for r in got} == {1: ["9fQx2LmZ7vKpT4sWbN8rYc3J"], 2: []}
    assert secrets.find_secrets(table([]), ratios).count() == 0


def test_license_phrases(table, odd_texts):
    pieces = ["GNU ", "general ", "public ", "License", " ", "apache ", "MIT ", "CC ", "by-", "nc ", "é "]
    texts = odd_texts + noise(pieces, 3) * 2
    rows = licenses.label_licenses(table(enumerate(texts), clashes=True)).select("doc_id", "notices").collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = words(texts[r.doc_id])
        want = sorted((i, label) for phrase, label in licenses.PHRASES for p in [phrase.split()]
                      for i in range(len(w) - len(p) + 1) if w[i:i + len(p)] == p)
        assert sorted((n.first_word, n.label) for n in r.notices if n.phrase) == want


def test_altered_notice(table):
    notice = next(text for text, label in licenses.NOTICES if label == "bsd")
    altered = "intro " + notice.upper().replace("SOURCE AND", "SOURCE CODE AND") + " outro"
    half = " ".join(notice.split()[:9])
    rows = licenses.label_licenses(table([(1, altered), (2, half)])).select("doc_id", "notices").collect()
    got = {r.doc_id: [(n.label, n.first_word) for n in r.notices] for r in rows}
    assert got == {1: [("bsd", 1)], 2: []}
    assert licenses.label_licenses(table([])).count() == 0
