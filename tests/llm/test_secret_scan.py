import base64
import hashlib
import random
import re

from curbline.llm import queries, secret_scan
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal, read_table_rows

# All keys, passwords and digests in this file are fake test data.
FAKE_KEY = "q7ZxK2vR9mTb4WpL8sNc3HdY6gJf"
DIGEST = hashlib.sha1(b"made up").hexdigest()

CASES = {
    None: "",
    "": "",
    "😀 PassWord : 'hunter22'": "assign:2:22",
    "token=short secret=longer": "assign:12:25",
    "token=token=abcdef": "assign:0:18",
    "to\N{KELVIN SIGN}en=abcdefgh": "",
    "AKIA" + "X" * 15: "",
    "AKIA" + "X" * 16: "access:0:20",
    "a" * 23 + " " + "b" * 24: "hex:24:48",
    f'api_key="{DIGEST}"': "assign:0:49,hex:9:49",
    f"é use {FAKE_KEY} here": "random:6:34",
    f"secret={FAKE_KEY}": "assign:0:35",
    f"checksum: {FAKE_KEY}": "",
    f"sha384-{FAKE_KEY}": "",
    DIGEST.upper(): "",
    "3f2b8c1e-9d4a-4e7b-a1c6-5d0e8f7a2b94 01ARZ3NDEKTSV4RRFFQ69G5FAV 20240101T101010Z-000123": "",
    "AbstractSingletonProxyFactoryBean2 /usr/share/doc/python3/index MAX_BYTES_PER_TRIGGER_V2": "",
    "word " * 400_000 + FAKE_KEY: "random:2000000:2000028",
}


def run_secret_scan(spark, ranks_file, rows):
    result_df = secret_scan.scan_secrets(create_documents_df(spark, rows), ranks_file)
    return result_df.select("doc_id", secret_scan.format_spans(result_df.spans))


def test_flags_rule_matches_and_random_strings_but_not_benign_identifiers(
    spark, ranks_file
):
    edge_cases = [(None, FAKE_KEY), (99, FAKE_KEY), (99, FAKE_KEY)]
    expected = [
        *enumerate(CASES.values()),
        *[(doc_id, "random:0:28") for doc_id, _ in edge_cases],
    ]
    assert_rows_equal(
        run_secret_scan(spark, ranks_file, [*enumerate(CASES), *edge_cases]), expected
    )


def test_detects_random_keys_in_prose_with_high_recall(spark, ranks_file):
    keys = [
        base64.b64encode(random.Random(seed).randbytes(24)).decode()
        for seed in range(300)
    ]
    results = run_secret_scan(
        spark,
        ranks_file,
        [(1, f"{key} {generate_text(key, 50, 'bb')}") for key in keys],
    ).collect()
    assert {row[1] for row in results} <= {"", "random:0:32"}
    assert sum(row[1] != "" for row in results) >= 294


def test_secret_start_points_to_assigned_value(spark, ranks_file):
    (span,) = (
        secret_scan.scan_secrets(
            create_documents_df(spark, [(1, "passwd = abcdef")]), ranks_file
        )
        .first()
        .spans
    )
    assert (span.start, span.secret_start, span.end) == (0, 9, 15)


def test_empty_table(spark, ranks_file):
    assert run_secret_scan(spark, ranks_file, []).count() == 0


def test_query_matches_reference_regexes(spark, sample_dir, ranks_file):
    assignment_pattern = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        re.I | re.A,
    )

    def reference_scan(text: str) -> tuple:
        matches_by_kind = {
            "assign": [
                match
                for match in assignment_pattern.finditer(text)
                if len(match[2]) >= 6
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
            ],
        }
        spans = sorted(
            (*match.span(), kind)
            for kind, matches in matches_by_kind.items()
            for match in matches
        )
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        return (
            *map(len, matches_by_kind.values()),
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *reference_scan(row["text"] or ""))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(queries.secret_spans(spark, sample_dir).drop("spans"), expected)
