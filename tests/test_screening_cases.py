"""Hand-written screening cases: one clean home-equity loan, and variants that each change one thing.

Every loan, party and value here is made up for the test. The run date is
2026-05-06, so the cutoff is 2026-04-30 and the 3, 6, 12 and 18-month windows
start on 2026-01-30, 2025-10-30, 2025-04-30 and 2024-10-30.
"""

from __future__ import annotations

import copy
import datetime as dt
import tempfile

import pytest

from loanpool import jobs
from tests.book_builder import write_book

AS_OF = dt.date(2026, 5, 6)


def clean_case() -> dict:
    return {
        "loan": {"entity": "CGHFL", "loan_status": "APPROVED", "c_final_disb_yn": "Y",
                 "sz_product_desc": "Home Equity", "sz_portfolio_desc": "Home Equity",
                 "f_sanctioned_amt": 1000000, "loan_amount_with_insurance": 1000000,
                 "principal_outstanding": 800000, "i_tenor": 120, "balance_tenure": 96, "f_ltv_per": 50.0,
                 "first_disbursement_date": "2024-05-01", "maturity_date": "2034-05-01", "i_cur_dpd": 0,
                 "sz_repayment_mode": "NACH", "npa_flag": "N", "c_cov_morat": "N", "c_cov_restructure": "N"},
        "app": {"entity": "CGHFL", "ltv_wo_insurance": 50.0},
        "borrower": {"entity": "CGHFL", "sz_appl_type_code": "BORROWER", "sz_appl_category_code": "I",
                     "person_name": "Test Person", "income_program": "Salaried",
                     "sz_primary_occupation": "Teacher", "dt_birth_date": "1985-01-01", "sz_cibil_score": "720"},
        "contact": {"entity": "CGHFL", "current_sz_postal_code": "560001"},
        "assets": [{"entity": "CGHFL", "i_asset_srno": 1, "property_type": "Residential",
                    "property_occupation": "Rented", "a_i_tot_valuation": 2000000}],
        "status": [],
        "presentations": [],
    }


def _set(part: str, **values):
    def change(case):
        case[part].update(values)
    return change


def _asset(**values):
    def change(case):
        case["assets"][0].update(values)
    return change


def _status(date: str, **values):
    def change(case):
        case["status"].append({"entity": "CGHFL", "dt_businessdate": date, "loan_status": "LIVE", "npa_flag": "N",
                               "i_dpd": 0, "f_overdue_principal": 0, "f_overdue_interest": 0, **values})
    return change


def _bounce(date: str):
    def change(case):
        case["presentations"].append({"entity": "CGHFL", "dt_installmentdue": date, "i_installment_no": 20,
                                      "bounce_status_same_day": "BOUNCE", "tech_bounce_ind": 0,
                                      "not_presented_ind": "PRESENTED", "manual_hold_ind": "NO_HOLD"})
    return change


def _second_asset(value):
    def change(case):
        case["assets"].append({"entity": "CGHFL", "i_asset_srno": 2, "property_type": "Commercial",
                               "property_occupation": "Rented", "a_i_tot_valuation": value})
    return change


def _no_assets(case):
    case["assets"].clear()


def _days_before(n: int) -> str:
    return (AS_OF - dt.timedelta(days=n)).isoformat()


B3, B5, B6 = "Seasoning < 6 months (MOB < 6)", "DPD or overdue breach", "Bounce norms not met"
B2, B4, B7 = "Funder / DA / NHB / NABARD assigned", "Restructured / Morat / NPA / Bucket", "Property restrictions"
B8, B9, B10 = "Blacklisted occupation", "Loan amount < 3L", "Age not in 21-75 range"
B11, B12 = "Tenure exceeds limit by amount", "LTV breach"
L2, L3, L6, L7 = ("Funder / DA assigned (ABFL rules)", "Seasoning < 180 days", "Original tenure > 180 months",
                  "Age / maturity breach (ABFL)")
L8, L9, L10 = "LTV origination > 70%", "Property type not res/comm/mix", "Overdue not zero"
L12, L13, L14 = "Peak DPD ever >= 90", "DPD 18M >= 30", "Bounce in L12M"

# name: (changes, bajaj failures, abfl failures, tiers that must hold)
CASES = {
    "clean": ([], [], [], {"eligible_bajaj_700": "Eligible", "eligible_abfl_700": "Eligible"}),
    "score_700": ([_set("borrower", sz_cibil_score="700")], [], [],
                  {"eligible_bajaj_700": "Eligible", "eligible_bajaj_675": "Eligible",
                   "eligible_abfl_700": "Eligible"}),
    "score_699": ([_set("borrower", sz_cibil_score="699")], [], [],
                  {"eligible_bajaj_700": "Ineligible", "eligible_bajaj_675": "Eligible",
                   "eligible_abfl_700": "Ineligible", "eligible_abfl_675": "Eligible"}),
    "score_675": ([_set("borrower", sz_cibil_score="675")], [], [],
                  {"eligible_bajaj_700": "Ineligible", "eligible_bajaj_675": "Eligible"}),
    "score_674": ([_set("borrower", sz_cibil_score="674")], [], [],
                  {"eligible_bajaj_675": "Ineligible", "eligible_abfl_675": "Ineligible"}),
    **{f"score_unusable_{i}": ([_set("borrower", sz_cibil_score=v)], [], [],
                               {"cibil_score": -1, "eligible_bajaj_700": "Eligible",
                                "eligible_abfl_700": "Ineligible"})
       for i, v in enumerate([None, "", "SUC", "750.5", "+750", "299"])},
    "organisation_400": ([_set("borrower", sz_appl_category_code="O", sz_cibil_score="400")], [], [],
                         {"eligible_abfl_700": "Eligible", "eligible_bajaj_700": "Ineligible"}),
    "no_category_400": ([_set("borrower", sz_appl_category_code=None, sz_cibil_score="400")], [], [],
                        {"eligible_abfl_700": "Eligible"}),
    "cersai_152": ([_asset(dt_cersai=_days_before(152))], [B3], [L3], {"mob_first_disb": 5}),
    "cersai_153": ([_asset(dt_cersai=_days_before(153))], [], [L3], {"mob_first_disb": 6}),
    "cersai_179": ([_asset(dt_cersai=_days_before(179))], [], [L3], {}),
    "cersai_180": ([_asset(dt_cersai=_days_before(180))], [], [], {}),
    "no_maturity": ([_set("loan", maturity_date=None)], [B10], [L7], {"age_at_maturity": 999}),
    "no_programme": ([_set("borrower", income_program=None)], [], [L7], {"profile_type": "OTHER"}),
    "dpd_30_in_6m": ([_status("2025-10-31", i_dpd=30)], [B5], [L13], {"ever_30_dpd_6m": 1}),
    "dpd_89_old": ([_status("2024-09-30", i_dpd=89)], [], [], {}),
    "dpd_90_old": ([_status("2024-09-30", i_dpd=90)], [B4], [L12], {"ever_bucket": 1}),
    "overdue_1000": ([_status("2026-04-30", f_overdue_interest=1000)], [], [L10], {}),
    "overdue_1000_01": ([_status("2026-04-30", f_overdue_interest=1000.01)], [B5], [L10], {}),
    "two_rows_one_bounce": ([_bounce("2025-12-05"), _bounce("2025-12-05")], [], [L14],
                            {"bounce_count_l3m": 0, "bounce_count_l6m": 1, "bounce_count_l12m": 1}),
    "ltv_70": ([_set("loan", principal_outstanding=1400000)], [B12], [], {}),
    "ltv_70_score_751": ([_set("loan", principal_outstanding=1400000), _set("borrower", sz_cibil_score="751")],
                         [], [], {}),
    "ltv_70_self_occupied": ([_set("loan", principal_outstanding=1400000), _asset(property_occupation="Self Occupied")],
                             [], [], {}),
    "amount_3000000_tenure_181": ([_set("loan", loan_amount_with_insurance=3000000, i_tenor=181)], [B11], [L6], {}),
    "amount_3000001_tenure_181": ([_set("loan", loan_amount_with_insurance=3000001, i_tenor=181)], [], [L6], {}),
    "commercial_500000": ([_second_asset(500000)], [], [], {"residential_pct": 80.0}),
    "commercial_500001": ([_second_asset(500001)], [B7], [], {}),
    "no_assets": ([_no_assets], [B7, B12], [L8, L9], {}),
    "furnished": ([_asset(property_type="Residential Furnished")], [B7], [], {"industrial_shed_count": 1}),
    "under_construction": ([_asset(property_subtype="Under Construction")], [], [], {}),
    "funder_blank": ([_set("loan", sz_funder_status="")], [B2], [], {}),
    "funder_b": ([_set("loan", sz_funder_status="B")], [B2], [], {}),
    "nhb_no": ([_set("loan", nhb="NO")], [], [L2], {}),
    "broker": ([_set("borrower", sz_primary_occupation="Broker")], [B8], [], {}),
    "lawyer_small": ([_set("borrower", sz_primary_occupation="Lawyer"),
                      _set("loan", loan_amount_with_insurance=299999)], [B8, B9], [], {}),
}


def build_case_book(spark, cases: dict, clean, prefix: str = "HL") -> str:
    rows = {name: [] for name in ("loans", "applications", "applicants", "contacts", "assets", "status_monthly",
                                  "presentations")}
    rows["serviceable_pins"] = [{"pincode": "560001"}]
    for i, (name, (changes, _, _, _)) in enumerate(cases.items()):
        case = copy.deepcopy(clean())
        for change in changes:
            change(case)
        loan, app = f"{prefix}{i:06d}", f"AP{i:06d}"
        entity = case["loan"]["entity"]
        rows["loans"].append({**case["loan"], "sz_loan_account_no": loan, "sz_application_no": app,
                              "sz_customer_no": f"CU{i:06d}"})
        rows["applications"].append({**case["app"], "entity": entity, "sz_application_no": app})
        party = {"entity": entity, "sz_application_no": app, "i_applicant_id": f"{i}01"}
        rows["applicants"].append({**case["borrower"], **party, "sz_loan_account_no": loan})
        rows["contacts"].append({**case["contact"], **party})
        rows["assets"] += [{**a, "entity": entity, "sz_application_no": app} for a in case["assets"]]
        rows["status_monthly"] += [{**s, "entity": entity, "sz_loan_account_no": loan} for s in case["status"]]
        rows["presentations"] += [{**p, "entity": entity, "sz_loan_account_no": loan} for p in case["presentations"]]
    return write_book(spark, tempfile.mkdtemp(prefix="cases-"), rows)


@pytest.fixture(scope="module")
def case_book(spark):
    return build_case_book(spark, CASES, clean_case)


def _by_case(rows):
    by_loan = {r.sz_loan_account_no: r for r in rows}
    return {name: by_loan[f"HL{i:06d}"] for i, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def screened(spark, case_book):
    return _by_case(jobs.screen_he_pool(spark, case_book, AS_OF).collect())


@pytest.fixture(scope="module")
def flagged(spark, case_book):
    return _by_case(jobs.he_flag_report(spark, case_book, AS_OF).collect())


def _reasons(text: str) -> list[str]:
    return [] if text == "NA" else text.split(", ")


@pytest.mark.parametrize("name", list(CASES))
def test_case(screened, name):
    _, bajaj, abfl, expected = CASES[name]
    row = screened[name]
    assert _reasons(row.bajaj_rejection_reason) == bajaj, row.bajaj_rejection_reason
    assert _reasons(row.abfl_rejection_reason) == abfl, row.abfl_rejection_reason
    for column, value in expected.items():
        assert row[column] == value, (column, row[column])


def test_two_failures_are_listed_in_rule_order(screened):
    assert screened["lawyer_small"].bajaj_rejection_reason == "Blacklisted occupation, Loan amount < 3L"


def test_flag_report_on_the_clean_loan(flagged):
    row = flagged["clean"]
    assert (row.overall_eligibility_at_700, row.overall_eligibility_at_675, row.rejection_reason) == (1, 1, "Eligible")


def test_flag_report_reason_can_read_eligible_when_flags_fail(flagged):
    # The reason list leaves out brokers, so a broker reads 'Eligible' while its overall flags are 0.
    row = flagged["broker"]
    assert row.profile_eligibility == 0
    assert (row.overall_eligibility_at_700, row.rejection_reason) == (0, "Eligible")


def test_flag_report_score_tiers(flagged):
    assert flagged["score_699"].rejection_reason == "CIBIL 675-699"
    assert (flagged["score_699"].overall_eligibility_at_700, flagged["score_699"].overall_eligibility_at_675) == (0, 1)
    assert flagged["score_674"].rejection_reason == "CIBIL < 675"
    assert flagged["score_unusable_2"].cibil_score == -1


def clean_msme_case() -> dict:
    case = clean_case()
    case["loan"].update(entity="CGCL", sz_product_desc="MSME Secured Business Loan", sz_portfolio_desc="MSME")
    return case


MSME_LTV = "LTV origination breach (res>70/comm>60)"
MSME_CASES = {
    "clean": ([], [], [], {}),
    "under_construction": ([_asset(property_subtype="Under Construction")], [B7], [L9], {}),
    "nhb_no": ([_set("loan", nhb="NO")], [], [], {}),
    "commercial_ltv_65": ([_second_asset(500000), _set("app", ltv_wo_insurance=65.0)], [], [MSME_LTV], {}),
    "residential_ltv_65": ([_set("app", ltv_wo_insurance=65.0)], [], [], {}),
}


@pytest.fixture(scope="module")
def msme_screened(spark):
    book = build_case_book(spark, MSME_CASES, clean_msme_case, prefix="ML")
    by_loan = {r.sz_loan_account_no: r for r in jobs.screen_msme_pool(spark, book, AS_OF).collect()}
    return {name: by_loan[f"ML{i:06d}"] for i, name in enumerate(MSME_CASES)}


@pytest.mark.parametrize("name", list(MSME_CASES))
def test_msme_case(msme_screened, name):
    _, bajaj, abfl, _ = MSME_CASES[name]
    row = msme_screened[name]
    assert _reasons(row.bajaj_rejection_reason) == bajaj, row.bajaj_rejection_reason
    assert _reasons(row.abfl_rejection_reason) == abfl, row.abfl_rejection_reason


def build_rows_book(spark, rows: dict) -> str:
    return write_book(spark, tempfile.mkdtemp(prefix="cases-"), rows)
