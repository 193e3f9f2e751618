"""Partner upload parsing against a plain-Python parser written from the same rules."""

import datetime
import hashlib
import re

import pytest

from ordlake import schemas
from ordlake.operators import partner
from ordlake.plans.partner import accepted_partner_orders
from ordlake.sources.tables import read_parquet_table
from tests.conftest import tables_dir

REQUIRED = ["pedido_id", "cliente_id", "produto_id", "quantidade", "data_pedido"]


def split_fields(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def parse_file(text):
    """(header ok, data lines, accepted rows as (linha, dict))."""
    if text.startswith("﻿"):
        text = text[1:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    header = [h.strip().lower() for h in split_fields(lines[0])]
    ok = all(n in header for n in REQUIRED)
    data = [(i + 1, ln) for i, ln in enumerate(lines) if i > 0 and ln.strip() != ""]
    accepted = []
    if ok:
        for linha, ln in data:
            fields = split_fields(ln)
            if len(fields) != len(header):
                continue
            row, good = {}, True
            for name in REQUIRED:
                v = fields[header.index(name)]
                if name == "data_pedido":
                    row[name] = v if v != "" else None
                    continue
                t = v.strip()
                if t == "":
                    row[name] = None
                elif re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
                    row[name] = int(t)
                else:
                    good = False
            if good:
                accepted.append((linha, row))
    return ok, len(data), accepted


def rejections(text):
    """(reason, count) pairs of a file's rejected header or lines, by the same rules."""
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    header = [h.strip().lower() for h in split_fields(lines[0])]
    if not all(n in header for n in REQUIRED):
        return {partner.REASON_HEADER: 1}
    out = {}
    for i, ln in enumerate(lines):
        if i == 0 or ln.strip() == "":
            continue
        fields = split_fields(ln)
        if len(fields) != len(header):
            reason = partner.REASON_FIELD_COUNT
        else:
            bad = False
            for name in REQUIRED[:-1]:
                t = fields[header.index(name)].strip()
                if t and not (re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63):
                    bad = True
            if not bad:
                continue
            reason = partner.REASON_BAD_INTEGER
        out[reason] = out.get(reason, 0) + 1
    return out


def brute_force(files):
    first = {}
    for f in sorted(files, key=lambda f: (f["recebido_em"], f["caminho"])):
        first.setdefault(hashlib.sha256(f["conteudo"].encode()).hexdigest(), f)
    out = []
    for f in first.values():
        _, _, accepted = parse_file(f["conteudo"])
        for linha, row in accepted:
            out.append((f["caminho"], linha, *[row[n] for n in REQUIRED], f["ingest_date"]))
    return sorted(out, key=repr)


T0 = datetime.datetime(2026, 8, 3, 10, 0, 0)

# Made-up partner uploads covering the layouts the parser must accept or reject.
MADE_UP = [
    ("parceiros/loja-a/ingest_date=2026-08-03/a.csv", "2026-08-03", T0,
     "pedido_id,cliente_id,produto_id,quantidade,data_pedido\n1,10,20,2,2026-08-01\n2,11,21,NA,2026-08-01\n"),
    ("parceiros/loja-a/ingest_date=2026-08-03/b.csv", "2026-08-03", T0 + datetime.timedelta(hours=1),
     "﻿QUANTIDADE , Data_Pedido,pedido_id,cliente_id,produto_id,canal\r\n 4 ,2026-08-02,3,12,22,web\r\n"
     "\r\n3.0,2026-08-02,4,12,22,web\r\n,\"2026-08-02\",\"5\",12,22,app\r\n"),
    ("parceiros/loja-b/ingest_date=2026-08-03/c.csv", "2026-08-03", T0,
     "pedido_id,cliente_id,produto_id,quantidade\n6,1,1,1\n"),
    ("parceiros/loja-b/ingest_date=2026-08-04/d.csv", "2026-08-04", T0 + datetime.timedelta(days=1),
     "pedido_id,cliente_id,produto_id,quantidade,data_pedido\n7,1,1,1\n8,1,1,1,2026-08-04,extra\n"
     "9,+1,-1,-2,\n10,\"1,5\",1,1,x\n"),
    ("parceiros/loja-b/ingest_date=2026-08-04/a-again.csv", "2026-08-04", T0 + datetime.timedelta(days=1),
     "pedido_id,cliente_id,produto_id,quantidade,data_pedido\n1,10,20,2,2026-08-01\n2,11,21,NA,2026-08-01\n"),
    ("parceiros/loja-c/ingest_date=2026-08-04/e.csv", "2026-08-04", T0,
     "pedido_id,cliente_id,produto_id,quantidade,data_pedido\n99999999999999999999,1,1,1,d\n11,1,1,1,\"dia \"\"x\"\"\"\n\n"),
]


def made_up_files(spark):
    return spark.createDataFrame(MADE_UP, schemas.ARQUIVOS)


def spark_rows(df):
    cols = ["caminho", "linha", *REQUIRED, "ingest_date"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_made_up_uploads_match_brute_force(spark):
    files = made_up_files(spark)
    expected = brute_force([r.asDict() for r in files.collect()])
    assert spark_rows(accepted_partner_orders(files)) == expected
    assert len(expected) == 5


def test_file_report_and_reuploads(spark):
    files = made_up_files(spark)
    report = {r["caminho"]: r for r in partner.file_report(files).collect()}
    status = {r["caminho"]: r["reenvio"] for r in partner.upload_status(files).collect()}
    for caminho, _, _, text in MADE_UP:
        ok, n_data, accepted = parse_file(text)
        r = report[caminho]
        assert (r["cabecalho_ok"], r["linhas_dados"], r["linhas_aceitas"]) == (ok, n_data, len(accepted))
        assert r["linhas_rejeitadas"] == n_data - len(accepted)
    assert status["parceiros/loja-b/ingest_date=2026-08-04/a-again.csv"] is True
    assert sum(status.values()) == 1


def test_rejected_files_and_lines_have_reasons(spark):
    files = made_up_files(spark)
    bad_files = {r["caminho"] for r in partner.rejected_files(files).collect()}
    assert bad_files == {"parceiros/loja-b/ingest_date=2026-08-03/c.csv"}
    bad_lines = partner.rejected_lines(partner.parse_lines(partner.first_uploads(files))).collect()
    assert all(r["motivo"] for r in bad_lines)
    assert len(bad_lines) == 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shop_uploads_match_brute_force(spark, folder):
    files = read_parquet_table(spark, tables_dir(folder), "arquivos_pedidos").select(*schemas.ARQUIVOS.fieldNames())
    expected = brute_force([r.asDict() for r in files.collect()])
    assert spark_rows(accepted_partner_orders(files)) == expected


@pytest.mark.parametrize("folder", ["made_up", "odd"])
def test_quarantine_by_shop_matches_brute_force(spark, folder):
    from ordlake.plans.partner import partner_quarantine_by_shop, partner_quarantine_of

    if folder == "made_up":
        files = made_up_files(spark)
        rows = [r.asDict() for r in files.collect()]
        got_df = partner_quarantine_of(files)
    else:
        d = tables_dir(folder)
        rows = [r.asDict() for r in read_parquet_table(spark, d, "arquivos_pedidos").collect()]
        got_df = partner_quarantine_by_shop(spark, d)
    first = {}
    for f in sorted(rows, key=lambda f: (f["recebido_em"], f["caminho"])):
        first.setdefault(hashlib.sha256(f["conteudo"].encode()).hexdigest(), f)
    want = {}
    for f in first.values():
        shop = re.search(r"parceiros/([^/]+)", f["caminho"]).group(1)
        for reason, n in rejections(f["conteudo"]).items():
            key = (shop, f["ingest_date"], reason)
            want[key] = want.get(key, 0) + n
    got = {(r["loja"], r["ingest_date"], r["motivo"]): r["ocorrencias"] for r in got_df.collect()}
    assert got == want and want



def test_each_line_is_split_once_in_uploads_dealt_to_tasks(spark):
    plan = partner.accepted_orders(partner.parse_lines(made_up_files(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(__line#") == 2  # on plain commas, or on those outside quotes
    assert plan.count("RepartitionByExpression [caminho") == 1
