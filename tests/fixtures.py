"""Small raw folders made up for the tests: portal captures, landed zips and
catalogs.  Names, codes and URLs are invented."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

BASE = "https://portal.example/contenidos/masiva/denue"
PAGE_URL = "https://portal.example/app/descargas/"


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def release(csv_text: str, fed: str = "09", meta: str | None = None, encoding: str = "latin-1") -> bytes:
    members = {"diccionario_de_datos/diccionario_de_datos_denue.csv": b"campo,descripcion\n",
               f"conjunto_de_datos/denue_{fed}_datos.csv": csv_text.encode(encoding)}
    if meta is not None:
        members["metadatos/metadatos_denue.txt"] = meta.encode("latin-1")
    return zip_bytes(members)


def write_folder(archives: list[tuple[str, str, bytes]], pages: list[tuple[int, str, str, int, str | None]] | None = None,
                 attempts: list[dict] | None = None) -> str:
    """archives: (url tail under BASE, 16-hex key, bytes).  Returns the folder."""
    folder = tempfile.mkdtemp(prefix="raw-")
    rows = []
    for i, (tail, key, content) in enumerate(archives):
        name = tail.rsplit("/", 1)[-1]
        rows.append(dict(path=f"s3a://landing-zone/denue/{key}/{name}", href=f"{BASE}/{tail}",
                         landed_at=datetime(2026, 5, 26, 14, i), length=len(content), content=content))
    pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
        ("path", pa.string()), ("href", pa.string()), ("landed_at", pa.timestamp("us")),
        ("length", pa.int64()), ("content", pa.binary())])), os.path.join(folder, "landed_archives.parquet"))
    if pages is None:
        anchors = "".join(f'<a href="{BASE}/{tail}">{tail}</a>\n' for tail, _, _ in archives)
        pages = [(1, PAGE_URL, "2026-01-01 00:00:00", 200, f"<html><body>{anchors}</body></html>")]
    pq.write_table(pa.Table.from_pylist(
        [dict(page_id=p, url=u, captured_at=datetime.fromisoformat(t), http_status=s, html=h)
         for p, u, t, s, h in pages],
        schema=pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("captured_at", pa.timestamp("us")),
                          ("http_status", pa.int32()), ("html", pa.string())])),
        os.path.join(folder, "portal_pages.parquet"))
    pq.write_table(pa.Table.from_pylist(attempts or [], schema=pa.schema([
        ("attempt_id", pa.int64()), ("run_id", pa.int64()), ("href", pa.string()), ("attempt", pa.int32()),
        ("started_at", pa.timestamp("us")), ("finished_at", pa.timestamp("us")), ("http_status", pa.int32()),
        ("bytes_received", pa.int64()), ("landed_path", pa.string()), ("error", pa.string())])),
        os.path.join(folder, "fetch_attempts.parquet"))
    pq.write_table(pa.table({"cve_ent": ["09", "15"], "entidad": ["Ciudad de México", "México"],
                             "abreviatura": ["CDMX", "MEX"]}), os.path.join(folder, "state_catalog.parquet"))
    pq.write_table(pa.table({"codigo_act": ["461110", "722511"], "nombre_act": ["Tiendas", "Restaurantes"],
                             "sector": ["46", "72"]}), os.path.join(folder, "activity_catalog.parquet"))
    return folder
