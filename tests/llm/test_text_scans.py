"""Personal data, secrets and quality counts, against plain regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shoplake.llm import personal_data, quality_rules, secret_scan

# Made-up fragments for the tests; the numbers and keys belong to nobody.
PERSONAL = ["@", "a", "b.c", ".", "1", "25", "300", "+", "(", ")", "-", " ", "0", "4111111111111111", "7", "é", "\n", "%", "example.com", "1.2.3.4", "99.1"]
SECRET = ["password", "secret", "token", "api_key", "APIKEY", ":", "=", " ", '"', "'", "abc", "a1b2c3", "/", "é", "\n", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789ab", "K", "login"]


def mixtures(parts, n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randint(0, 16))) for _ in range(n)]


def digits(text):
    return re.sub("[^0-9]", "", text)


def test_strict_personal_data_equals_plain_patterns():
    for text in mixtures(PERSONAL, 20_000):
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(d := digits(m[0])) <= 19 and personal_data.passes_luhn(d)]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]
        assert [s[:3] for s in personal_data.personal_spans(text) if s[4]] == expected


def test_checksums_and_context_decide():
    kinds = lambda text: [s[0] for s in personal_data.personal_spans(text)]
    assert kinds("account GB82 WEST 1234 5698 7654 32 there") == ["iban"]
    assert kinds("account GB83 WEST 1234 5698 7654 32 there") == []
    assert kinds("her ssn is 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []


def test_strict_secrets_equal_plain_patterns():
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = ["assign", "access", "hex"]
    for text in mixtures(SECRET, 20_000):
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected.sort(key=lambda s: (s[1], kinds.index(s[0])))
        assert [s[:3] for s in secret_scan.secret_spans(text) if s[4]] == expected
        redacted = secret_scan.redact(text)
        assert not [s for s in secret_scan.secret_spans(redacted) if s[4]]


def test_guess_costs_order_values():
    costs = [secret_scan.guess_cost(v) for v in ("password", "aaaaaaaaaaaa", "19991231", "Summer2024!", "xK9#qLm2vR")]
    assert costs == sorted(costs) and costs[-2] < secret_scan.LEAST_COST < costs[-1]
    assert [s[0] for s in secret_scan.secret_spans("login: xK9#qLm2vR")] == ["credential"]
    assert secret_scan.secret_spans("login: required") == []


def test_whole_values_of_credential_names_are_judged():
    # Made-up credentials.
    kinds = lambda text: [s[0] for s in secret_scan.secret_spans(text)]
    for name in ("password", "passwd", "secret", "token", "api_key", "login"):
        for separator in (": ", "=", " is "):
            assert secret_scan.redact(f"{name}{separator}xK9#qLm2vR here") == f"{name}{separator}[REDACTED] here"
    assert kinds("password=abcdef#Q9z!") == ["assign", "credential"]
    assert secret_scan.redact("password=abcdef#Q9z! here") == "[REDACTED] here"
    assert kinds("password=abcdef12345") == ["assign"]
    assert kinds("The secret is patience. My login is well-known, and the token is required.") == []


def test_counts_equal_their_definitions(documents, odd_texts):
    texts = [*odd_texts, *mixtures(["a", "b", " ", " ", "\n", "\v", "#", "|", " "], 300)]
    for row in quality_rules.judge_texts(documents(texts), ["doc_id"]).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 100 else set(windows)
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = text.split("\n")
        dups = sum(bool(re.search("[^\x20\x09-\x0d]", line)) and line in lines[:i] for i, line in enumerate(lines))
        assert row[1:6] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), dups, len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_order_never_changes_a_verdict(spark, documents, odd_texts):
    table = documents([*odd_texts, " ".join(map(str, range(200)))])
    names = list(quality_rules.RULES)
    assert sorted(quality_rules.plan_cascade(table)) == sorted(names)
    assert [r.doc_id for r in quality_rules.keep_good_texts(table, order=names[::-1]).collect()] == [len(odd_texts)]
    assert quality_rules.keep_good_texts(table.limit(0)).count() == 0


def test_more_of_the_same_never_makes_a_text_pass():
    draw = random.Random(3)
    words = [f"word{draw.randrange(90)}" for _ in range(9000)]  # junk that repeats few phrases
    passes = [not quality_rules.RULES["few_distinct_words"](quality_rules.Measures(" ".join(words[:n]))) for n in range(50, 9000, 50)]
    assert passes == sorted(passes, reverse=True) and passes[0] and not passes[-1]
    varied = " ".join(f"word{draw.randrange(5000)}" for _ in range(9000))
    assert not quality_rules.RULES["few_distinct_words"](quality_rules.Measures(varied))


def test_spans_and_redaction_of_odd_rows(documents, odd_texts):
    table = documents([*odd_texts, "token = abcdef123 and me@example.com"])
    found = personal_data.find_personal_data(table, ["doc_id"]).where(F.size("spans") > 0).collect()
    assert [(r.doc_id, r.spans[0].kind) for r in found] == [(len(odd_texts), "email")]
    assert secret_scan.find_secrets(table, ["doc_id"]).where(F.size("spans") > 0).count() == 1
    assert [r.text for r in secret_scan.redact_secrets(table).collect()] == [*odd_texts, "[REDACTED] and me@example.com"]


def test_words_of_the_corpus_are_no_secrets(documents):
    # Made-up phrases and values for the test.
    phrases = ["login: documentation", "credentials: username", "auth: middleware", "pass: through"]
    secrets = ["login: xkwqzvbtrmp", "auth: tR7#kd92mQ"]
    prose = "The documentation says that each username goes through the middleware."
    texts = [*phrases, *secrets * 20, prose]
    redacted = [r.text for r in secret_scan.redact_secrets(documents(texts)).collect()]
    assert redacted == [*phrases, *["login: [REDACTED]", "auth: [REDACTED]"] * 20, prose]
