"""Column expressions for names, labels, dates, marks and rates.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no function needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French weekday names, Monday first, as printed on sheets and stored in the timetable.
WEEKDAYS = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")

# The two half-day sessions, in the order they happen within a day.
SESSIONS = ("matin", "apres-midi")

# Header cells A5:H5 of a sign-in sheet.
SHEET_HEADER = ("Numero_et", "Nom", "Prénom", "Filière", "Niveau", "Présent (O/N)",
                "Signature", "Remarque")

# Marks read as present / absent once trimmed and upper-cased.
PRESENT_MARKS = ("O", "OUI")
ABSENT_MARKS = ("N", "NON")

# Unicode white space (Java regex syntax): ASCII blanks, NEL, no-break space,
# Ogham space, the U+2000 block spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic spaces.
WS_CLASS = ("\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
            "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")
# Python's str.strip also treats the file/group/record/unit separators as blanks.
STRIP_CLASS = WS_CLASS + "\\x{1C}-\\x{1F}"
# The same blanks as literal characters, for trimming without a regular expression.
BLANK_CHARS = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000\x1c\x1d\x1e\x1f")
# Characters a file name may not carry: < > : " / \ | ? * and control characters.
FORBIDDEN_CLASS = '<>:"/\\\\|?*\\x{00}-\\x{1F}'


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def french_weekday(d: Column | str) -> Column:
    """Date -> Lundi ... Dimanche (``weekday`` is 0 on Monday)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), F.weekday(col_(d)) + 1)


def session_rank(s: Column | str) -> Column:
    """0 for the morning, 1 for the afternoon; sessions never sort as text."""
    s = col_(s)
    return F.when(s == "matin", 0).when(s == "apres-midi", 1)


def strip_blanks(c: Column | str) -> Column:
    """Remove Unicode white space at both ends only (a character-set trim, no regex).

    Most text begins and ends with a printable ASCII character, which two comparisons
    tell; only the rest is searched for blanks.
    """
    c = col_(c)
    last = F.substring(c, -1, 1)
    clean = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(BLANK_CHARS)))


def filename_token(c: Column | str, limit: int = 80) -> Column:
    """Make text safe for a file name.

    Null counts as empty; forbidden characters and controls are deleted, each
    run of white space or underscores becomes one ``_``, outer ``_`` go, the
    result is cut to ``limit`` code points, and ``x`` replaces an empty token.
    """
    s = F.coalesce(col_(c), F.lit(""))
    s = F.regexp_replace(s, f"[{FORBIDDEN_CLASS}]", "")
    s = F.regexp_replace(s, f"[{WS_CLASS}]+", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.when(F.char_length(s) > limit,
               F.regexp_replace(F.substring(s, 1, limit), "_+$", "")).otherwise(s)
    return F.when(s == "", F.lit("x")).otherwise(s)


def sheet_file_name(intitule: Column | str, ens_nom: Column | str, ens_prenom: Column | str,
                    cours_id: Column | str) -> Column:
    """<title>_<teacher family name>_<teacher given name>_cours<id>.xlsx"""
    return F.concat(filename_token(intitule, 70), F.lit("_"), filename_token(ens_nom, 35),
                    F.lit("_"), filename_token(ens_prenom, 35), F.lit("_cours"),
                    col_(cours_id).cast("string"), F.lit(".xlsx"))


def course_id_from_name(name: Column | str) -> Column:
    """Course id from a final ``_cours<digits>.xlsx`` suffix; null otherwise."""
    digits = F.regexp_extract(col_(name), r"_cours([0-9]+)\.xlsx\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def clock_label(h: Column | str) -> Column:
    """First five characters of a stored time; a null gives ''."""
    return F.coalesce(F.substring(col_(h), 1, 5), F.lit(""))


def slot_label(start: Column | str, end: Column | str) -> Column:
    """Start and end labels joined by an en dash (U+2013)."""
    return F.concat(clock_label(start), F.lit("–"), clock_label(end))


def display_name(prenom: Column | str, nom: Column | str) -> Column:
    """Given name, a space, family name, white space removed at both ends."""
    return strip_blanks(F.concat(F.coalesce(col_(prenom), F.lit("")), F.lit(" "),
                                 F.coalesce(col_(nom), F.lit(""))))


def full_name(prenom: Column | str, nom: Column | str) -> Column:
    """Given then family name, nulls left out, outer blanks removed; null if both are null."""
    p, n = col_(prenom), col_(nom)
    return F.when(p.isNull() & n.isNull(), F.lit(None).cast("string")).otherwise(
        strip_blanks(F.concat_ws(" ", p, n)))


def run_date(text: Column | str, requested_at: Column | str) -> Column:
    """Date typed in a request: blank means the UTC date of the request.

    Otherwise the whole text must be yyyy-M-d (one or two digit month and day)
    naming a real date; anything else gives null.
    """
    t = col_(text)
    today = utc_date(requested_at)
    well_formed = t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & ~t.startswith("0000")
    parsed = F.when(well_formed, F.try_to_date(t, "yyyy-M-d"))
    return F.when(t.isNull() | (t == ""), today).otherwise(parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / 86_400_000_000).cast("int"))


def utc_instant(text: str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' text read as a UTC instant, whatever the session time zone."""
    return F.to_timestamp(F.lit(f"{text}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def sheet_path(base: str, date_jour: Column | str, session: Column | str,
               file_name: Column | str) -> Column:
    """<base>/<yyyy-MM-dd>/<session>/<file name>"""
    return F.concat_ws("/", F.lit(base.rstrip("/")), F.date_format(col_(date_jour), "yyyy-MM-dd"),
                       col_(session), col_(file_name))


def presence_flag(mark: Column | str) -> Column:
    """O/OUI -> true, N/NON -> false after trimming and upper-casing; else null."""
    m = F.upper(strip_blanks(col_(mark)))
    return (F.when(m.isin(*PRESENT_MARKS), F.lit(True))
            .when(m.isin(*ABSENT_MARKS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def normalise_name(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and upper-case."""
    return F.upper(F.regexp_replace(strip_blanks(col_(c)), f"[{WS_CLASS}]+", " "))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to two decimals, in exact integer arithmetic.

    The hundredths are floor((20000 * part + whole) / (2 * whole)), an integral
    division, so no binary float is involved.  A zero or null whole gives null.
    """
    a, b = col_(part).cast("bigint"), col_(whole).cast("bigint")
    cents = F.call_function("div", a * 20000 + b, b * 2)
    return F.when(b > 0, (cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)"))
                  .cast("decimal(5,2)"))
