"""Derived per-row fields.

Several fields have two definitions in the buyers' processes: the screening
form (defaults filled before comparing, measured at the run date) and the flag
report form (NULL kept, measured at the month-end cutoff). Both are kept under
separate names; they are not interchangeable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanpool.functions.text import blank_if_null, col, contains_any, lower_text, strip_ws, upper_text

DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25


def lit_date(day: dt.date) -> Column:
    return F.lit(day).cast("date")


# ---------------------------------------------------------------- numbers

def safe_number(c: str | Column, default: float | None = None, dtype: str = "double") -> Column:
    """A bad, NULL or NaN number becomes ``default``."""
    value = (col(c).cast("string")).try_cast(dtype)
    if dtype == "double":
        value = F.when(~F.isnan(value), value)
    return value if default is None else F.coalesce(value, F.lit(default).cast(dtype))


def money_from_text(c: str | Column) -> Column:
    """Instalment amounts stored as text: strip blanks and thousands commas."""
    cleaned = F.regexp_replace(strip_ws(c), ",", "")
    return cleaned.try_cast("decimal(18,2)")


# ---------------------------------------------------------------- status

def disbursement_status(flag: str | Column) -> Column:
    """Screening form: upper-cased ``Y`` is FULLY, anything else PARTIAL."""
    return F.when(upper_text(flag) == "Y", F.lit("FULLY")).otherwise(F.lit("PARTIAL"))


def disbursement_label(flag: str | Column) -> Column:
    """Flag-report form: ``Y`` and ``N`` are labelled, anything else NULL."""
    c = col(flag)
    return F.when(c == "Y", F.lit("Fully_Disbursed")).when(c == "N", F.lit("Partially_Disbursed"))


def yes_no(flag: str | Column) -> Column:
    """Upper-cased ``Y`` renders as Yes, anything else No."""
    return F.when(upper_text(flag) == "Y", F.lit("Yes")).otherwise(F.lit("No"))


# ---------------------------------------------------------------- seasoning and age

def seasoning_days(anchor: str | Column, as_of: dt.date) -> Column:
    """Days on book from the anchor to the run date; 0 without an anchor."""
    return F.coalesce(F.datediff(lit_date(as_of), col(anchor)), F.lit(0)).cast("int")


def months_on_book(anchor: str | Column, as_of: dt.date) -> Column:
    """Ceiling of days / 30.44; 0 without an anchor."""
    days = F.datediff(lit_date(as_of), col(anchor)).cast("double")
    return F.coalesce(F.ceil(days / F.lit(DAYS_PER_MONTH)).cast("int"), F.lit(0))


def calendar_mob(day: str | Column, cutoff: dt.date) -> Column:
    """Ceiling of calendar months from ``day`` to the cutoff; NULL stays NULL."""
    return F.ceil(F.months_between(lit_date(cutoff), col(day), False)).cast("int")


def months_since(day: str | Column, cutoff: dt.date) -> Column:
    """Fractional calendar months from ``day`` to the cutoff."""
    return F.months_between(lit_date(cutoff), col(day), False)


def whole_years(start: str | Column, end: str | Column | dt.date) -> Column:
    """Integer part of days / 365.25, truncated toward zero; NULL if a date is NULL."""
    end_c = lit_date(end) if isinstance(end, dt.date) else col(end)
    return (F.datediff(end_c, col(start)).cast("double") / F.lit(DAYS_PER_YEAR)).cast("int")


def floored_years(start: str | Column, end: str | Column | dt.date) -> Column:
    """Floor of days / 365.25; NULL if a date is NULL."""
    end_c = lit_date(end) if isinstance(end, dt.date) else col(end)
    return F.floor(F.datediff(end_c, col(start)).cast("double") / F.lit(DAYS_PER_YEAR)).cast("int")


def age_current(dob: str | Column, as_of: dt.date) -> Column:
    """Screening form: whole years at the run date, 0 without a birth date."""
    return F.coalesce(whole_years(dob, as_of), F.lit(0))


def age_at_maturity(dob: str | Column, maturity: str | Column) -> Column:
    """Screening form: whole years at maturity, 999 when either date is missing."""
    return F.coalesce(whole_years(dob, maturity), F.lit(999))


def tape_age(dob: str | Column, as_of: dt.date) -> Column:
    """Difference of calendar years, ignoring the birthday."""
    return (F.year(lit_date(as_of)) - F.year(col(dob))).cast("int")


# ---------------------------------------------------------------- score and profile

def clean_score(text: str | Column) -> Column:
    """Screening form: trimmed all-digit score of 300 or more, else -1."""
    s = strip_ws(blank_if_null(text))
    value = s.try_cast("int")
    return (F.when(s.rlike(r"^[0-9]+$") & (value >= 300), value)
            .otherwise(F.lit(-1)).cast("int"))


def upload_score(text: str | Column) -> Column:
    """Upload form: NULL when the text holds a letter or does not parse; no floor."""
    s = strip_ws(col(text))
    return F.when(~s.rlike("[A-Za-z]"), s.try_cast("int"))


def has_udyam(text: str | Column) -> Column:
    """1 when the registration number is non-blank after trimming, else 0."""
    return F.when(F.trim(blank_if_null(text)) != "", F.lit(1)).otherwise(F.lit(0)).cast("int")


def profile_type(program: str | Column) -> Column:
    """Screening form: SALARIED, SENP or OTHER (NULL included)."""
    p = lower_text(program)
    return (F.when(p.contains("salar"), F.lit("SALARIED"))
            .when(p.contains("senp") | p.contains("sep"), F.lit("SENP"))
            .otherwise(F.lit("OTHER")))


def profile_type_report(program: str | Column) -> Column:
    """Flag-report form: named self-employed programmes are SENP; others upper-cased."""
    c = col(program)
    p = F.lower(c)
    return (F.when(p.contains("salar"), F.lit("SALARIED"))
            .when(p.contains("senp") | p.contains("sep")
                  | c.isin("Self Employed - NIP", "Self Employed - NIP-CPM"), F.lit("SENP"))
            .otherwise(F.upper(c)))


def customer_type(person_name: str | Column, org_name: str | Column) -> Column:
    return (F.when(col(person_name).isNotNull(), F.lit("Individual"))
            .when(col(org_name).isNotNull(), F.lit("Non-Individual")))


def customer_subtype(salary_type: str | Column) -> Column:
    t = F.upper(F.trim(col(salary_type)))
    return (F.when(t == "SAL", F.lit("Salaried"))
            .when(t.isin("SENP", "SEP"), F.lit("Self-Employed"))
            .otherwise(col(salary_type)))


# ---------------------------------------------------------------- collateral

def current_ltv(pos: str | Column, value: str | Column) -> Column:
    """POS * 100 / value as double; NULL when the value is 0 or missing."""
    v = col(value).cast("double")
    return F.when(v != 0, col(pos).cast("double") * F.lit(100.0) / v)


# ---------------------------------------------------------------- contacts and identity

def best_phone(factory: str | Column | None, mobile1: str | Column, mobile2: str | Column,
               mobile_no: str | Column, current: str | Column, current_exact: bool = False) -> Column:
    """First ten-character number among the mobiles, then the current line."""
    parts = []
    if factory is not None:
        f = col(factory).cast("string")
        parts.append(F.when(F.length(f) == 10, f))
    for m in (mobile1, mobile2, mobile_no):
        m = col(m).cast("string")
        parts.append(F.when(F.length(m) == 10, m))
    cur = col(current).cast("string")
    parts.append(F.when(F.length(cur) == 10, cur) if current_exact else F.when(F.length(cur) >= 10, cur))
    return F.coalesce(*parts)


def best_email(*cols: str | Column) -> Column:
    return F.coalesce(*[col(c) for c in cols])


def party_name(person: str | Column = "person_name", org: str | Column = "sz_org_name") -> Column:
    return F.coalesce(col(person), col(org))


def party_pan(id2: str | Column = "sz_id2", panno: str | Column = "sz_panno") -> Column:
    return F.coalesce(col(id2), col(panno))


def format_address(*parts: str | Column, sep: str = " ", trim: bool = True) -> Column:
    """Join address parts; NULL parts become empty so inner separators remain."""
    joined = F.concat_ws(sep, *[blank_if_null(p) for p in parts])
    return F.trim(joined) if trim else joined


def region_label(branch_code: str | Column, region: str | Column) -> Column:
    r = col(region)
    return (F.when(col(branch_code) == "JNJ", F.lit("RJ1"))
            .when(r == "NR", F.lit("North"))
            .when(r == "WT", F.lit("West"))
            .otherwise(r))


# ---------------------------------------------------------------- products

# Product names the small-business buyer tags as pre-approved or RCF, exactly as
# the loan system spells them (note the en dash).
PA_RCF_PRODUCTS = (
    "Samriddhi Loans",
    "Pre-Approved Loan",
    "Saathi preapproved topup",
    "Emergency Credit Line Guarantee Scheme",
    "Emergency Credit Line Guarantee Scheme 2",
    "RETAILS CONSTRUCTION FINANCE",
    "HE – Assignment",
    "RCF FUNDING",
)


def product_tag(product: str | Column) -> Column:
    return F.when(col(product).isin(*PA_RCF_PRODUCTS), F.lit("PA_RCF")).otherwise(F.lit("Other"))


def msme_flag(product: str | Column, loan_portfolio: str | Column, app_portfolio: str | Column) -> Column:
    p = upper_text(product)
    excluded = p.isin(*[name.upper() for name in PA_RCF_PRODUCTS])
    ok = (p.contains("SME") & ~excluded & ~contains_any(p, ["MICROLAP", "MICRO LAP"])
          & ~upper_text(loan_portfolio).contains("EQUITY") & ~upper_text(app_portfolio).contains("EQUITY"))
    return F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int")


# ---------------------------------------------------------------- constitution

def constitution_label(category: str | Column, code: str | Column) -> Column:
    """Co-borrower KYC form of the constitution."""
    c = F.upper(col(code))
    return (F.when(col(category) == "I", F.lit("Individual"))
            .when(c.isin("PART", "PARTNER", "PAR", "FIR"), F.lit("Partnership"))
            .when(c.isin("PROP", "PROPR", "SPR", "PROPRIETOR"), F.lit("Proprietorship"))
            .when(c.isin("PVT", "PRL", "PRIVATE LIMITED"), F.lit("Company"))
            .when(c.isin("HUF", "HNUF"), F.lit("HUF"))
            .when(c.isin("LLP", "LIMITED LIABILITY"), F.lit("LLP"))
            .when(c == "IND", F.lit("Individual"))
            .otherwise(blank_if_null(code)))


def legal_constitution(code: str | Column, org_name: str | Column, residency: str | Column) -> Column:
    """Legal-constitution code: thirteen ordered rules, default PROP."""
    c = F.upper(col(code))
    n = F.upper(col(org_name))
    r = col(residency)

    def ends(*suffixes: str) -> Column:
        out = None
        for s in suffixes:
            t = n.endswith(s)
            out = t if out is None else out | t
        return out

    def has(*words: str) -> Column:
        out = None
        for w in words:
            t = n.contains(w)
            out = t if out is None else out | t
        return out

    return (F.when(c.isin("FIR", "PARTNER", "PAR"), F.lit("PART"))
            .when(c.isin("HNUF", "HUF") | has("HUF"), F.lit("HUF"))
            .when((c == "SELF EMP NON PROF") | r.isin("Indian", "RI"), F.lit("RESI"))
            .when(c.isin("LIMITED LIABILITY", "LLP") | ends("LLP"), F.lit("LLP"))
            .when(c.isin("PSU", "PUBLIC", "PUL"), F.lit("PUBL"))
            .when(c.isin("PROPRIETOR", "SPR", "PROPR"), F.lit("PROP"))
            .when(c == "TST", F.lit("TRST"))
            .when((c == "SOCIETY") | has("SOCIETY", "SOSIETY"), F.lit("SOCT"))
            .when(has("SAMITI", "SANSTHA", "SCHOOL"), F.lit("AOP"))
            .when(ends("TRUST"), F.lit("TRST"))
            .when(c.isin("PRIVATE LIMITED", "PRL")
                  | ends("PRIVATE LIMITED", "PVT LTD", "PRIVATE LTD", "P LTD", "P LIMITED",
                         "PRIVATED LIMITED"), F.lit("PVTL"))
            .when(ends("LIMITED"), F.lit("PUBL"))
            .when(F.upper(r).isin("FR", "NRI"), F.lit("NRI"))
            .otherwise(F.lit("PROP")))


# ---------------------------------------------------------------- names and KYC

def split_name(name: str | Column) -> tuple[Column, Column, Column]:
    """First, middle and last name from single-space tokens, without trimming."""
    n = blank_if_null(name)
    tokens = F.split(n, " ", -1)
    spaces = F.size(tokens) - 1
    first = F.when(col(name).isNull(), F.lit("")).otherwise(F.element_at(tokens, 1))
    middle = F.when(col(name).isNotNull() & (spaces >= 2), F.element_at(tokens, 2)).otherwise(F.lit(""))
    last = F.when(col(name).isNotNull() & (spaces >= 1), F.element_at(tokens, -1)).otherwise(F.lit(""))
    return first, middle, last


def kyc_id_type(pan: Column, aadhaar: Column, voter: Column, licence: Column) -> Column:
    return (F.when(pan.isNotNull(), F.lit("PAN"))
            .when(aadhaar.isNotNull(), F.lit("AADHAAR"))
            .when(voter.isNotNull(), F.lit("VOTER ID"))
            .when(licence.isNotNull(), F.lit("DRIVING LICENSE")))


def kyc_id_list(pan: Column, aadhaar: Column, voter: Column, licence: Column) -> Column:
    """Ids joined with a spaced bar; the bar leads the text when PAN is absent."""
    rest = [F.when(c.isNotNull(), F.concat(F.lit(" | "), c)).otherwise(F.lit("")) for c in (aadhaar, voter, licence)]
    return F.concat(blank_if_null(pan), *rest)
