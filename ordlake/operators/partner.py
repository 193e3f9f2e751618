"""Parsing of partner CSV uploads held as whole-file text.

Each upload is one row (path, landing date, upload time, file text). Lines
are split and validated inside the row with array and higher-order
functions, so only whole uploads are shuffled, to parse them in parallel;
``posexplode`` turns their lines into rows carrying their line number.

Rules:

* a leading byte-order mark is ignored; lines end in LF or CRLF; blank
  lines are skipped but keep their place in the line numbering;
* line 1 is the header; names match case-insensitively after trimming, and
  a header lacking any order field rejects the whole file; extra columns are
  ignored;
* fields split on commas outside double quotes; quoted fields are unquoted
  (a doubled quote inside stands for one quote);
* a line is rejected when its field count differs from the header's, or an
  id or quantity field, trimmed, is neither empty nor an optionally signed
  integer; empty fields are null; the order date stays text;
* of files with identical text, only the one with the smallest
  (upload time, path) is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ["pedido_id", "cliente_id", "produto_id", "quantidade", "data_pedido"]
INTEGER_FIELDS = ["pedido_id", "cliente_id", "produto_id", "quantidade"]
# Split on commas that are followed by an even number of quotes (outside quotes).
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"

REASON_HEADER = "cabecalho sem coluna obrigatoria"
REASON_FIELD_COUNT = "numero de campos difere do cabecalho"
REASON_BAD_INTEGER = "campo inteiro invalido"


def once(value: Column) -> Column:
    """``value``, worked out once per row however many later columns use it.

    Spark puts a plain column's expression into each of its uses, which would split a line
    again for every check of every field.
    """
    return F.explode(F.array(value))


def file_lines(text: Column) -> Column:
    """The file's lines: BOM removed, split on LF, trailing CR dropped (blank lines kept)."""
    body = F.regexp_replace(text, "^\ufeff", "")
    return F.split(body, "\r?\n", -1)


def unquote(field: Column) -> Column:
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line, unquoted.

    Lines without a double quote (nearly all) split on plain commas; only
    quoted lines pay for the quote-aware split and unquoting.
    """
    plain = F.split(line, ",", -1)
    quoted = F.transform(F.split(line, FIELD_SPLIT, -1), unquote)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def header_names(lines: Column) -> Column:
    return F.transform(split_fields(F.element_at(lines, 1)), lambda n: F.lower(F.trim(n)))


def header_ok(header: Column) -> Column:
    return F.forall(F.array(*[F.lit(n) for n in REQUIRED]), lambda n: F.array_contains(header, n))


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def field_of(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name`` (null when the header lacks it)."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def integer_ok(value: Column) -> Column:
    t = F.trim(value)
    return value.isNull() | (t == "") | (t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull())


def integer_value(value: Column) -> Column:
    t = F.trim(value)
    return F.when(t != "", t.try_cast("bigint"))


def fields_problem(fields: Column, header: Column) -> Column:
    """Reason a line (already split into fields) is rejected, or null when it is accepted."""
    integers = F.array(*[field_of(fields, header, name) for name in INTEGER_FIELDS])
    bad_int = F.exists(integers, lambda value: ~integer_ok(value))
    return (
        F.when(F.size(fields) != F.size(header), F.lit(REASON_FIELD_COUNT))
        .when(bad_int, F.lit(REASON_BAD_INTEGER))
    )


def with_digest(files: DataFrame, text: str = "conteudo") -> DataFrame:
    """Add ``__digest``: SHA-256 of the file text (identical text, identical digest)."""
    return files.withColumn("__digest", F.sha2(F.col(text), 256))


def first_uploads(files: DataFrame) -> DataFrame:
    """One row per distinct file text: the upload with the smallest (recebido_em, caminho).

    ``min_by`` aggregates partially in every task, so a text uploaded many
    times is reduced to one candidate per task before the shuffle.
    """
    keyed = with_digest(files)
    row = F.struct(*[F.col(c) for c in files.columns])
    order = F.struct("recebido_em", "caminho")
    firsts = keyed.groupBy("__digest").agg(F.min_by(row, order).alias("__first"))
    return firsts.select("__first.*")


def first_upload_paths(files: DataFrame) -> DataFrame:
    """``caminho`` of every upload that is the first with its text (one row per distinct text)."""
    return upload_status(files).where(~F.col("reenvio")).select("caminho")


def keep_first_uploads(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows (with ``caminho``) that come from first uploads only.

    Only file metadata and digests travel to decide which uploads are
    first; the rows themselves are filtered by a semi join on the path.
    """
    return rows.join(first_upload_paths(files), "caminho", "left_semi")


def upload_status(files: DataFrame) -> DataFrame:
    """Per upload: ``caminho``, ``__digest`` and ``reenvio`` (an earlier upload had the same text)."""
    meta = with_digest(files).select("caminho", "recebido_em", "__digest")
    firsts = meta.groupBy("__digest").agg(F.min(F.struct("recebido_em", "caminho")).alias("__first"))
    return meta.join(firsts, "__digest").select(
        "caminho", "__digest", (F.col("caminho") != F.col("__first.caminho")).alias("reenvio")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Every data line of every file: caminho, linha, the raw line and its rejection reason.

    Files with a rejected header yield no lines here (see :func:`rejected_files`).
    Uploads are dealt out first, as a table of whole files often lies in one row group that a
    single task would read and parse.
    """
    dealt = files.select("caminho", "ingest_date", "conteudo").repartition("caminho")
    staged = dealt.select("caminho", "ingest_date", once(file_lines(F.col("conteudo"))).alias("__lines"))
    good = staged.select("*", once(header_names(F.col("__lines"))).alias("__header")).where(header_ok(F.col("__header")))
    exploded = good.select(
        "caminho", "ingest_date", "__header", F.posexplode("__lines").alias("__pos", "__line")
    ).where((F.col("__pos") > 0) & ~is_blank(F.col("__line")))
    split = exploded.select("*", once(split_fields(F.col("__line"))).alias("__fields"))
    return split.select(
        "caminho",
        "ingest_date",
        (F.col("__pos") + 1).cast("bigint").alias("linha"),
        F.col("__line").alias("conteudo_linha"),
        "__header",
        "__fields",
        fields_problem(F.col("__fields"), F.col("__header")).alias("motivo"),
    )


def accepted_orders(lines: DataFrame) -> DataFrame:
    """Accepted lines as order rows: caminho, linha, the five order fields, ingest_date."""
    wanted = F.struct(*[field_of(F.col("__fields"), F.col("__header"), n).alias(n) for n in REQUIRED])
    ok = lines.where(F.col("motivo").isNull()).select("caminho", "linha", once(wanted).alias("__wanted"), "ingest_date")
    cols = [integer_value(F.col(f"__wanted.{n}")).alias(n) for n in INTEGER_FIELDS]
    date_text = F.col("__wanted.data_pedido")
    return ok.select(
        "caminho",
        "linha",
        *cols,
        F.when(date_text != "", date_text).alias("data_pedido"),
        "ingest_date",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("motivo").isNotNull()).select(
        "caminho", "ingest_date", "linha", "conteudo_linha", "motivo"
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Uploads whose header lacks an order field, with the reason."""
    header = header_names(file_lines(F.col("conteudo")))
    return files.where(~header_ok(header)).select(
        "caminho", "ingest_date", F.lit(REASON_HEADER).alias("motivo")
    )


def file_report(files: DataFrame) -> DataFrame:
    """Per upload: header accepted, data lines, accepted and rejected lines.

    Counted inside each row with higher-order functions, without exploding.
    """
    staged = files.select("caminho", file_lines(F.col("conteudo")).alias("__lines"))
    staged = staged.select(
        "caminho",
        header_names(F.col("__lines")).alias("__header"),
        F.transform(
            F.filter(F.slice("__lines", 2, 1 << 30), lambda ln: ~is_blank(ln)), split_fields
        ).alias("__data"),
    )
    header = F.col("__header")
    accepted = F.size(F.filter("__data", lambda fields: fields_problem(fields, header).isNull()))
    n_data = F.size("__data").cast("bigint")
    ok = header_ok(header)
    n_accepted = F.when(ok, accepted).otherwise(F.lit(0)).cast("bigint")
    return staged.select(
        "caminho",
        ok.alias("cabecalho_ok"),
        n_data.alias("linhas_dados"),
        n_accepted.alias("linhas_aceitas"),
        (n_data - n_accepted).alias("linhas_rejeitadas"),
    )


def shop_of(path: Column) -> Column:
    """The partner shop: the path segment after ``parceiros/``."""
    return F.regexp_extract(path, r"parceiros/([^/]+)", 1)
