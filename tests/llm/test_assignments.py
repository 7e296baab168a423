"""Literals assigned to sensitive names, in many notations. All secrets here are invented."""

import pytest

from rowguard.llm.assignments import assigned_literals
from rowguard.llm.secrets import fixed_spans, secret_spans, secrets

ASSIGNED = [
    (r'db_credentials = "Zx8\"1mQpL7"', [r"Zx8\"1mQpL7"]),
    ('db_credentials = K\nK = "Zx81mQpL77tR"', ["Zx81mQpL77tR"]),
    ('A = B\nsigning_secret = A\nB = "Zx81mQpL77tR"', ["Zx81mQpL77tR"]),
    ("<dbPassword>Zx81mQpL77</dbPassword>", ["Zx81mQpL77"]),
    ('<property name="auth.secret" value="Zx81mQpL77"/>', ["Zx81mQpL77"]),
    ('<entry key="auth.secret">Zx81mQpL77</entry>', ["Zx81mQpL77"]),
    ('config.set("private_key", "Zx81mQpL77tR")', ["Zx81mQpL77tR"]),
    ("source.setPassword('Zx81mQpL77')", ["Zx81mQpL77"]),
    ('passphrase = """Zx81\nmQpL"77"""', ['Zx81\nmQpL"77']),
    ("private_key: |\n  Zx81mQpL77\n  tRkk92\nnext: 1", ["Zx81mQpL77\n  tRkk92"]),
    ('env["DB_CREDENTIALS"] = "Zx81mQpL77"', ["Zx81mQpL77"]),
    ('credentials: str = "Zx81mQpL77"', ["Zx81mQpL77"]),
    ('credentials: Optional[str] = "Zx81mQpL77"', ["Zx81mQpL77"]),
    ('var credentials string = "Zx81mQpL77"', ["Zx81mQpL77"]),
    ('passphrase = "correct horse battery"', ["correct horse battery"]),
    ('credentials = "Zx81m" + "QpL77"', ["Zx81m", "QpL77"]),
    ('credentials = ("Zx81m"\n    "QpL77")', ["Zx81m", "QpL77"]),
    ('{"credentials": "Zx81mQpL77", "colour": "Blue-1234567"}', ["Zx81mQpL77"]),
    ('link = "Server=db1;Pwd=Zx81mQpL77;"', ["Zx81mQpL77"]),
    ("It doesn't matter: credentials=Zx81mQpL77", ["Zx81mQpL77"]),
    ("private_key_path = /etc/ssl/server.pem", []),
    ('colour = "Zx81mQpL77tR"', []),
    ("credentials: SecretString99 = load()", []),
    ('credentials = ""\ncredentials =', []),
    ("credentials = credentials", []),
]


@pytest.mark.parametrize(("text", "want"), ASSIGNED)
def test_literals_of_sensitive_names(text, want):
    assert sorted(text[a:b] for a, b in assigned_literals(text)) == sorted(want)


def test_fixed_spans_stay_among_all(spark):
    texts = [None, "", *(t for t, _ in ASSIGNED), "password=hunter22 " * 20_000, '"' * 50_000, "a='" * 50_000, "key <a " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS fixed", "2 AS spans")
    for r in secrets(rows).collect():
        text = texts[r["doc_id"]] or ""
        assert r["fixed"] == [f"{kind}:{a}:{b}" for a, _, b, kind in fixed_spans(text)]
        assert set(r["fixed"]) <= set(r["spans"])
        assert len(r["spans"]) == len(secret_spans(text)[1])
    assert secrets(rows.limit(0)).collect() == []
