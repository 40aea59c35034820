"""Secrets and personal data against Python's own matching. All credentials are made up for the test."""

import hashlib
import re

from quarry.llm.personal_data import find_personal_data, personal_data_digests, redacted
from quarry.llm.secrets import find_secrets, secret_digests
from quarry.llm.trigrams import trigram_query

TEXTS = [
    "😀é password: 'abcdef1' x", "token=token=abcdefg", "secret= token = abcdefgh", "API_KEY=123456 " * 200, "f" * 100_000, "AKIA" + "A" * 16,
    "a@b.c+d@e.f x@y a@b.c. q@r-.-", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.0003.4", "4111 1111 1111 1111 5500000000000004 4111-1111-1111-1112",
    "+1 (555) 123-4567 +49 30 1234567890123456 +1 2", "a" * 20_000 + "@b" + ".c" * 5000, "", None,
]


def _luhn(found):
    digits = [int(c) for c in re.sub("[^0-9]", "", found)][::-1]
    return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


SECRETS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) < 256),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: _luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}


def _expected(rules):
    return {(i, kind, m.start(), m.end()) for i, t in enumerate(TEXTS) for kind, (p, ok) in rules.items() for m in re.finditer(p, t or "") if ok(m)}


def _docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, found int")


def _got(df, rules):
    return {(r.doc_id, s.kind, s.start, s.stop) for r in df.collect() for s in r.found if s.kind in rules}


def test_secrets(spark):
    found = find_secrets(_docs(spark))
    assert found.count() == len(TEXTS)
    assert _got(found, SECRETS) == _expected(SECRETS)


def test_personal_data(spark):
    assert _got(find_personal_data(_docs(spark)), PERSONAL) == _expected(PERSONAL)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs).count() == 0
    assert find_personal_data(docs).count() == 0


def test_context_reveals_identifiers_without_a_format(spark):
    rows = [(i, f"word{i} my badge no +1 555 010{i} 22 thanks") for i in range(20)] + [(99, "and my badge no 77-10042 ok"), (98, "we sold 77-10043 today")]
    docs = spark.createDataFrame([(i, t, len(t), "en") for i, t in rows], "doc_id long, text string, n_chars long, lang string")
    clean = {r.doc_id: r for r in redacted(docs).collect()}
    assert clean[99].text == "and my badge no <context> ok" and clean[99].n_chars == len(clean[99].text)
    assert clean[98].text == rows[-1][1]
    assert clean[3].text == "word3 my badge no <phone> thanks"


def test_trigram_queries():
    assert trigram_query("ab(cd|ef)+x?") == []
    assert trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("(token|key)=") == [[frozenset({"en=", "ken", "oke", "tok"}), frozenset({"ey=", "key"})]]


def test_texts_with_very_many_matches(spark):
    mails = " ".join(f"m{k}@made.up 10.0.0.{k % 300}" for k in range(15_000))
    docs = spark.createDataFrame([(1, mails), (2, "token=abcdef1 " * 30_000)], "doc_id long, text string")
    spans = {(s.kind, s.start, s.stop) for r in find_personal_data(docs).where("doc_id = 1").collect() for s in r.found}
    assert spans == {(kind, m.start(), m.end()) for kind in ("email", "ip") for m in re.finditer(PERSONAL[kind][0], mails) if PERSONAL[kind][1](m)}
    assert find_secrets(docs).selectExpr("size(found) n").where("n > 0").collect() == [(30_000,)]
    marked = re.sub(r"10\.0\.0\.(\d+)", lambda m: "<ip>" if int(m[1]) < 256 else m[0], re.sub(r"m\d+@made\.up", "<email>", mails))
    assert redacted(docs).where("doc_id = 1").first().text == marked


def _digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans).encode()).hexdigest()


def test_digests_equal_a_restatement(spark):
    docs = _docs(spark).union(_docs(spark).limit(3))  # with repeated rows
    secrets, personal = (sorted(_expected(rules)) for rules in (SECRETS, PERSONAL))
    for r in secret_digests(docs).collect():
        own = sorted((s[1:] for s in secrets if s[0] == r.doc_id), key=lambda s: (s[1], list(SECRETS).index(s[0])))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in own) for kind in SECRETS)
        assert r.base_sha256 == _digest(own)
    rows = personal_data_digests(docs).collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        own = sorted((s[1:] for s in personal if s[0] == r.doc_id), key=lambda s: (list(PERSONAL).index(s[0]), s[1]))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == kind for s in own) for kind in PERSONAL)
        assert r.base_sha256 == _digest(own) and r.n_spans == len([x for x in r.spans.split(",") if x]) >= len(own)
