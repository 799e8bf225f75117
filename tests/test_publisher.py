import email
import io
import urllib.error
import urllib.request
import urllib.response

import pytest

from monthline import schemas
from monthline.plans.extract import extract_documents
from monthline.sources.publisher import FolderSource, UrlSource
from monthline.sources.transport import download, read_file
from tests.support import LOAD_TIMESTAMP, make_document, frame, collect_sorted_rows

REQUESTS_SCHEMA = {"indicador": "string", "request_path": "string"}
BODY = make_document({"Ene.2020": "3,5"}, title="Índice")


def test_executors_fetch_each_request_path(spark, tmp_path):
    for code, body in (("A", BODY), ("B", "not a document")):
        path = tmp_path / "api" / code / "json" / "2020-1" / "2025-12"
        path.parent.mkdir(parents=True)
        path.write_text(body, encoding="utf-8-sig")
    requests = frame(
        spark,
        REQUESTS_SCHEMA,
        [(code, f"{code}/json/2020-1/2025-12") for code in "ABC"],
    )

    source = UrlSource((tmp_path / "api").as_uri(), connections=2)
    documents = extract_documents(source, requests, str(tmp_path / "out"))
    assert collect_sorted_rows(
        documents, "indicador", "kind", "outcome", "nombre_api"
    ) == [
        ("A", "payload", "ok", "Índice"),
        ("B", "reject", "bad_json", None),
        ("C", "reject", "no_response", None),
    ]


@pytest.mark.parametrize(
    "failure, status",
    [(urllib.error.HTTPError("", 503, "", None, None), 503), (TimeoutError(), None)],
)
def test_download_uses_15_second_timeout_and_does_not_retry(
    monkeypatch, failure, status
):
    timeouts = []

    def failing_urlopen(url, timeout):
        timeouts.append(timeout)
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    # Dummy URL; no network request is made.
    source = UrlSource("https://publisher.invalid")
    assert download(source.base_url, "A/json/2020-1/2025-12", source.timeout) == (
        status,
        None,
    )
    assert timeouts == [15]


def test_download_url_encodes_path_and_uses_declared_charset(monkeypatch):
    def fake_urlopen(url, timeout):
        headers = email.message_from_string(
            "Content-Type: application/json; charset=latin-1"
        )
        body = io.BytesIO(f"año {url}".encode("latin-1"))
        return urllib.response.addinfourl(body, headers, url, 203)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert download("base", "A B/json", timeout=1) == (203, "año base/A%20B/json")


def test_read_file_returns_no_body_for_missing_or_corrupt_file(tmp_path):
    # Simulate a corrupt file with invalid UTF-8.
    (tmp_path / "damaged").write_bytes(b"\xff")
    assert read_file(tmp_path.as_uri(), 200, "damaged") == (200, None)
    assert read_file(tmp_path.as_uri(), 200, "gone") == (None, None)


def test_landed_files_match_latest_response_bodies_exactly(spark, tmp_path):
    latest_bodies = {"../a": "ñ\r\n\n", "b": "", "c": None, "d": BODY}
    bodies = [("d", "an older body"), *latest_bodies.items()]
    rows = [
        (n, name, "C", "", "", LOAD_TIMESTAMP, 200, body)
        for n, (name, body) in enumerate(bodies)
    ]
    landing_dir = tmp_path / "landing área"
    source = FolderSource(str(landing_dir)).land(
        frame(spark, schemas.API_RESPONSES, rows)
    )

    file_contents = sorted(
        path.read_bytes() for path in (landing_dir / "documents").glob("*/*")
    )
    assert file_contents == sorted(
        body.encode() for body in latest_bodies.values() if body is not None
    )
    requests = frame(
        spark, REQUESTS_SCHEMA, [(name,) for name in [*latest_bodies, "never fetched"]]
    )
    fetched_bodies = dict(
        collect_sorted_rows(source.fetch(requests), "indicador", "body")
    )
    assert fetched_bodies == latest_bodies | {"never fetched": None}
