"""Delimited records from physical lines, following each file's own header.

Input is one row per physical line: (file id, line number, decoded text).  A
record may span several lines when a quoted field holds a line break.  A quote
opens a field only at the start of a record or right after a separator; quotes
elsewhere are text.  Whether a line ends within a quoted field thus depends
on the line and on whether it began within one, so every line is a small
function of that state.  Chaining these functions along a file tells where
records start.  A file may be very large, so they are chained in two levels:
lines within blocks of line numbers, then blocks (one row each).  No window
ever holds more than one block or one file's block list, whatever a file's
size.

Only each line's number and its function of the state are exchanged for this,
never its text.  The outcome comes back to the lines as pages: a few bits for
each of 64 lines.  Then only the texts of multi-line records are exchanged, to
be glued together; single-line records (nearly all) are complete where they
are.  Fields are split JVM-side: a plain split for records without quotes, and
a linear tokenizing pattern for the rest.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sentinela.session import materialize

BLOCK_LINES = 1 << 16
#: As many lines as a long has bits.
PAGE_LINES = 64
#: So many pages, of 134 million lines, take about 200 MB in each executor.
MOST_PAGES_SENT = 1 << 21


def _patterns(sep: str, quote: str) -> tuple[str, str, str]:
    """Patterns of the rest of a quoted field up to its closing quote, of text up to the next separator, and of
    whole fields that each follow a separator.  Possessive, so that no text is read twice."""
    s, q = re.escape(sep), re.escape(quote)
    quoted = f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}"
    rest = f"[^{s}]*+"
    return quoted, rest, f"(?:{s}(?:{q}{quoted}{rest}|(?!{q}){rest}))*+"


def ends_open(text: Column, began_open: bool, sep: str = "|", quote: str = '"') -> Column:
    """Whether a line ends within a quoted field, given whether it began within one."""
    quoted, rest, fields = _patterns(sep, quote)
    if began_open:
        return ~text.rlike(f"\\A{quoted}{rest}{fields}\\z")
    return F.when(text.contains(quote), ~F.concat(F.lit(sep), text).rlike(f"\\A{fields}\\z")).otherwise(False)


def chain_states(rows: DataFrame, order: WindowSpec, closed: str, opened: str, names: tuple[str, str]) -> DataFrame:
    """The state (1 inside a quoted field) before each row, if the first row began closed, and if it began open.

    Columns ``closed`` and ``opened`` give the state in which each row ends when
    it began closed and when it began open.  A row that ends alike either way
    settles the state; the others keep or flip it, so the last settling row and
    the number of flips after it are enough.
    """
    own = ((F.col(closed) == 1) & (F.col(opened) == 0)).cast("int")
    rows = rows.withColumn("_flips", F.sum(own).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    settles = F.when(F.col(closed) == F.col(opened), F.struct(F.col(closed).alias("state"), F.col("_flips").alias("at")))
    rows = rows.withColumn("_settled", F.last(settles, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)))
    since = F.col("_flips") - own - F.coalesce("_settled.at", F.lit(0))
    return rows.select("*", *[((F.coalesce("_settled.state", F.lit(first)) + since) % 2).alias(name)
                              for first, name in enumerate(names)]).drop("_flips", "_settled")


def _bits(start: int, place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(start).cast("long"), place)


def place_lines(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``_single``, ``_r`` and ``_seq`` of ``places`` to ``lines``, matched by ``_f`` and ``_l``.

    ``places`` also has ``_start`` and ``_counted``: whether a record starts in
    the line, and whether it is one that ``_seq`` counts.  One row per page
    holds these as bits, from which each line takes its own values, so that
    ``lines`` stay where they are unless there are too many pages to send.
    """
    page, place = F.floor(F.col("_l") / PAGE_LINES).alias("_page"), F.pmod("_l", F.lit(PAGE_LINES)).cast("int")
    marked = [F.bit_or(F.when(F.col(c), _bits(1, place)).otherwise(F.lit(0).cast("long"))).alias(f"{c}s")
              for c in ("_single", "_start", "_counted")]
    pages = materialize(places.groupBy("_f", page).agg(
        *marked, F.min("_r").alias("_first_r"), F.max("_seq").alias("_last_seq")), "paginas")
    if pages.count() <= MOST_PAGES_SENT:
        pages = F.broadcast(pages)
    upto = F.bitwise_not(_bits(-2, place))
    starts = F.col("_starts").bitwiseAND(upto)
    last_start = F.col("_page") * PAGE_LINES + F.length(F.bin(starts)) - 1
    later = F.bit_count(F.col("_counteds").bitwiseAND(F.bitwise_not(upto)))
    return lines.withColumn("_page", page).join(pages, ["_f", "_page"]).select(
        *lines.columns, (F.col("_singles").bitwiseAND(_bits(1, place)) != 0).alias("_single"),
        F.when(starts == 0, F.col("_first_r")).otherwise(last_start).alias("_r"),
        (F.col("_last_seq") - later).alias("_seq"))


def assemble_records(lines: DataFrame, file: str, line: str, text: str, quote: str = '"',
                     strip_cr: str = "each", carry: list[str] = (),
                     block_lines: int = BLOCK_LINES, sep: str = "|") -> DataFrame:
    """Glue physical lines into records.

    ``strip_cr="each"`` removes one trailing carriage return from every line
    before gluing; ``"record_end"`` removes it only where a record ends, so
    line breaks inside quotes are kept exactly.  Blank records are dropped.
    Columns in ``carry`` are taken from a record's first line.

    Returns (file, line, seq, text, *carry): ``line`` is the record's first
    physical line and ``seq`` its ordinal among the file's non-blank records.

    One window pass per block computes, for both states in which the block may
    begin, where records start and how many start; a small table with one row
    per block then fixes each block's actual state and what it inherits from
    earlier blocks.  ``lines`` is read three times, so store it first if it is
    expensive.
    """
    body = F.col(text)
    if strip_cr == "each":
        body = F.regexp_replace(body, "\r\\z", "")
    texts = lines.select(F.col(file).alias("_f"), F.col(line).cast("long").alias("_l"), body.alias("_t"),
                         *[F.col(c) for c in carry])
    blank = (F.col("_t") == "") if strip_cr == "each" else (F.regexp_replace("_t", "\r\\z", "") == "")

    l = texts.select("_f", "_l", F.floor(F.col("_l") / block_lines).alias("_b"), blank.alias("_blank"),
                     ends_open(F.col("_t"), False, sep, quote).cast("int").alias("_e0"),
                     ends_open(F.col("_t"), True, sep, quote).cast("int").alias("_e1"))

    in_block = Window.partitionBy("_f", "_b").orderBy("_l")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    l = chain_states(l, in_block, "_e0", "_e1", ("_s0", "_s1"))
    per_state = []
    for p in (0, 1):
        starts = F.col(f"_s{p}") == 0
        per_state += [F.max(F.when(starts, F.col("_l"))).over(upto).alias(f"_ms{p}"),
                      F.sum(F.when(starts & ~F.col("_blank"), 1).otherwise(0)).over(upto).alias(f"_n{p}"),
                      F.lead(f"_s{p}").over(in_block).alias(f"_next{p}")]
    l = l.select("*", *per_state)
    # The windowed lines feed the block summary and the pages: materialise them once.
    l = materialize(l, "linhas")

    blocks = Window.partitionBy("_f").orderBy("_b")
    before_block = blocks.rowsBetween(Window.unboundedPreceding, -1)
    last_state = [F.max_by(F.when(F.col(f"_s{p}") == 0, F.col("_e0")).otherwise(F.col("_e1")), "_l").alias(f"_o{p}")
                  for p in (0, 1)]
    summary = l.groupBy("_f", "_b").agg(
        *last_state, F.max("_ms0").alias("_ls0"), F.max("_ms1").alias("_ls1"),
        F.max("_n0").alias("_c0"), F.max("_n1").alias("_c1"))
    summary = chain_states(summary, blocks, "_o0", "_o1", ("_in", "_unused"))
    chosen_last = F.when(F.col("_in") == 0, F.col("_ls0")).otherwise(F.col("_ls1"))
    chosen_count = F.when(F.col("_in") == 0, F.col("_c0")).otherwise(F.col("_c1"))
    summary = summary.select(
        "_f", "_b", "_in",
        F.max(chosen_last).over(before_block).alias("_carry_start"),
        F.coalesce(F.sum(chosen_count).over(before_block), F.lit(0)).alias("_carry_n"),
        F.coalesce(F.lead("_in").over(blocks) == 0, F.lit(True)).alias("_next_block_starts"))

    l = l.join(F.broadcast(summary), ["_f", "_b"])
    entry = F.col("_in")
    chosen = lambda name: F.when(entry == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))
    start = chosen("_s") == 0
    next_start = F.coalesce(chosen("_next") == 0, F.col("_next_block_starts"))
    record_line = F.coalesce(chosen("_ms"), F.col("_carry_start"))
    seq = F.col("_carry_n") + chosen("_n")
    l = place_lines(texts, l.select("_f", "_l", (start & next_start).alias("_single"), start.alias("_start"),
                                    (start & ~F.col("_blank")).alias("_counted"), record_line.alias("_r"),
                                    seq.alias("_seq")))

    single = l.where("_single").select("_f", F.col("_l").alias("_r"), "_seq", "_t", *carry)
    first = F.min(F.struct("_l", *[F.col(c) for c in carry]))
    multi = (l.where(~F.col("_single")).groupBy("_f", "_r").agg(
        F.min("_seq").alias("_seq"), first.alias("_first"),
        F.array_sort(F.collect_list(F.struct("_l", "_t"))).alias("_parts"))
        .select("_f", "_r", "_seq", F.array_join(F.transform("_parts", lambda x: x["_t"]), "\n").alias("_t"),
                *[F.col(f"_first.{c}").alias(c) for c in carry]))
    records = single.unionByName(multi)
    if strip_cr != "each":
        records = records.withColumn("_t", F.regexp_replace("_t", "\r\\z", ""))
    return records.where(F.col("_t") != "").select(
        F.col("_f").alias(file), F.col("_r").alias(line), F.col("_seq").alias("seq"),
        F.col("_t").alias(text), *carry)


def header_fields(lines: DataFrame, file: str, line: str, text: str, header_line: int = 1,
                  sep: str = "|", quote: str = '"') -> DataFrame:
    """(file, _header): the parsed header of each file, from its first line.

    A UTF-8 byte-order mark read as Latin-1 (three characters) is removed so
    that the first column name still matches.
    """
    t = F.regexp_replace(F.regexp_replace(F.col(text), "\r\\z", ""), "^\u00EF\u00BB\u00BF", "")
    return lines.where(F.col(line) == header_line).select(
        F.col(file), split_fields(t, sep, quote).alias("_header"))


def split_fields(c: Column, sep: str = "|", quote: str = '"') -> Column:
    """Split one record into its fields.

    A field that starts with a quote ends at its closing quote, doubled quotes
    standing for one; text between that quote and the next separator is kept,
    and so are quotes inside other fields.  Records without quotes take a plain
    split.
    """
    s, q = re.escape(sep), re.escape(quote)
    quoted, rest, _ = _patterns(sep, quote)
    inner = f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+"
    # Every match starts with a separator (one is prepended), so no match is
    # empty and the matcher never skips a separator after an empty field.
    token = f"{s}({q}{quoted}{rest}|{q}{inner}\\z|{rest})"
    fields = F.regexp_extract_all(F.concat(F.lit(sep), c), F.lit(token), 1)

    def unquote(f: Column) -> Column:
        parts = f"(?s)\\A{q}({inner}){q}?(.*)\\z"
        return F.when(f.startswith(quote), F.concat(
            F.replace(F.regexp_extract(f, parts, 1), F.lit(quote * 2), F.lit(quote)),
            F.regexp_extract(f, parts, 2))).otherwise(f)

    return F.when(c.contains(quote), F.transform(fields, unquote)).otherwise(F.split(c, s, -1))


def map_by_header(records: DataFrame, headers: DataFrame, file: str, line: str, columns: list[str],
                  fields: str = "_fields", header_line: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split records into well-formed rows, mapped to ``columns`` by each
    file's header, and rejects whose field count differs from the header's or
    whose file has no header (``_largura`` is then NULL).

    Column positions are looked up once per file on the header table (one row
    per file) and joined to the records.  Empty fields become NULL.
    """
    positions = headers.select(
        F.col(file), F.size("_header").alias("_width"),
        *[F.array_position(F.col("_header"), c).cast("int").alias(f"_pos_{i}") for i, c in enumerate(columns)])
    body = records.where(F.col(line) != header_line).join(F.broadcast(positions), file, "left")
    width = F.size(fields)
    good = body.where(width == F.col("_width"))
    bad = body.where(~width.eqNullSafe(F.col("_width")))

    def value(i: int) -> Column:
        pos = F.col(f"_pos_{i}")
        return F.when(pos > 0, F.nullif(F.element_at(F.col(fields), pos), F.lit("")))

    keep = [c for c in records.columns if c != fields]
    rows = good.select(*keep, *[value(i).alias(c) for i, c in enumerate(columns)])
    rejects = bad.select(*keep, width.cast("int").alias("campos"), F.col("_width").alias("_largura"))
    return rows, rejects
