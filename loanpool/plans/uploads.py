"""The pool-upload sheets: one template sheet per kind of record for a sale list.

Each sheet reads only the home-equity book and only the loans on the sale
list. The list is a DataFrame of loan numbers (compared exactly), so it is
applied as a semi join that Spark broadcasts when the list is small and
shuffles when it is a whole book. Every sheet is a join of the listed loans to
one child table, rendered through its layout in one projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.operators.collateral import top_asset
from loanpool.operators.history import advance_summary, first_tranche, next_due_date
from loanpool.operators.parties import bank_lookup
from loanpool.operators.universe import applicants_by_role
from loanpool.plans.layouts import blank, const, derive, render, take
from loanpool.sources.book import Book
from loanpool.sources.schemas import HOME_EQUITY_ENTITY


def sale_list_keys(ids: DataFrame) -> DataFrame:
    """The sale list as distinct loan numbers under the loan-number column name."""
    first = "sz_loan_account_no" if "sz_loan_account_no" in ids.columns else ids.columns[0]
    return ids.select(F.col(first).cast("string").alias("sz_loan_account_no")).distinct()


def _he(df: DataFrame) -> DataFrame:
    return df.filter(F.col("entity") == HOME_EQUITY_ENTITY)


def listed(df: DataFrame, ids: DataFrame, key: str = "sz_loan_account_no") -> DataFrame:
    """Home-equity rows of ``df`` whose loan number (column ``key``) is on the list."""
    keys = sale_list_keys(ids).withColumnRenamed("sz_loan_account_no", key)
    return _he(df).join(keys, key, "left_semi")


def listed_loans(book: Book, ids: DataFrame) -> DataFrame:
    return listed(book.loans, ids)


def _assets_of(book: Book, loans: DataFrame) -> DataFrame:
    return _he(book.assets).join(loans.select("entity", "sz_application_no"), ["entity", "sz_application_no"], "left_semi")


# ---------------------------------------------------------------- deal and loan data

DEAL_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Branch", "branch"),
    take("Relationship officer/executive", "relationship_officer", "sz_rm_name"),
    const("Product", "product", "Home Equity"),
    take("Scheme", "scheme"),
    take("Asset Cost", "asset_cost", "top_value", "decimal(18,2)"),
    const("No Of Asset", "no_of_asset", 1, "int"),
    take("Requested Loan Amount", "requested_loan_amount", "eligible_loan_amount", "decimal(18,2)"),
    derive("Final Rate", "final_rate", lambda: F.col("f_curr_interestrate") / 100.0, ["f_curr_interestrate"],
           "double"),
    take("Sector Type", "sector_type", "sz_primary_occupation"),
    take("Loan Purpose", "loan_purpose", "loan_purpose_description"),
    take("Next Due Date DD-MM-YYYY", "next_due_date", "next_due_date", "date"),
    take("Repay Effective Date DD-MM-YYYY", "repay_effective_date", "installment_start_date", "date"),
    derive("No of Advance Installment", "no_of_advance_installment",
           lambda: F.coalesce(F.col("advance_count"), F.lit(0)).cast("long"), ["advance_count"], "bigint"),
    blank("Interest Compounding Frequency", "interest_compounding_frequency"),
    const("Frequency", "frequency", "M"),
    take("Tenure", "tenure", "i_tenor", "int"),
    take("Re-Payment Mode", "repayment_mode", "sz_repayment_mode"),
    const("Installment Type", "installment_type", "EMI"),
    blank("Credit Period(in days)", "credit_period_days"),
    const("Installment Mode", "installment_mode", "NACH"),
    const("Interest Frequency", "interest_frequency", "M"),
    blank("Business Type", "business_type"),
    blank("Anchor Id", "anchor_id"),
    blank("Dealer Id", "dealer_id"),
    blank("Vendor Id", "vendor_id"),
    take("Sanction Validity Date", "sanction_validity_date", "app_sanction_date", "date"),
    take("Deal Sanction Amount", "deal_sanction_amount", "f_sanctioned_amt", "decimal(18,2)"),
    blank("CRM NO", "crm_no"),
    take("External Customer ID", "external_customer_id", "sz_customer_no"),
    blank("Card_No", "card_no"),
    blank("field_1", "field_1"),
    blank("los_scheme_name", "los_scheme_name"),
    blank("merchant_id", "merchant_id"),
    const("FI_VERIFICATION", "fi_verification", "Y"),
    const("TECH_VERIFICATION", "tech_verification", "Y"),
    const("LEGAL_VERIFICATION", "legal_verification", "Y"),
    take("Cersai ID", "cersai_id", "sz_cersai_sec_int_id"),
]


def upload_deal(book: Book, ids: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per listed loan with an application (and per borrower row, as the join gives)."""
    loans = listed_loans(book, ids)
    apps = _he(book.applications).select("entity", "sz_application_no", "branch",
                                         F.col("sanction_date").alias("app_sanction_date"))
    occupation = applicants_by_role(_he(book.applicants)).select("entity", "sz_application_no",
                                                                 "sz_primary_occupation")
    disb = listed(book.disbursements, ids)
    officer = first_tranche(disb).select("entity", "sz_loan_account_no", "sz_rm_name")
    advance = advance_summary(disb).select("entity", "sz_loan_account_no",
                                           F.col("no_advance_installments").alias("advance_count"))
    due = next_due_date(listed(book.installments, ids), as_of)
    asset = top_asset(_assets_of(book, loans), ["sz_cersai_sec_int_id"])
    rows = (loans.join(apps, ["entity", "sz_application_no"])
            .join(occupation, ["entity", "sz_application_no"], "left")
            .join(officer, ["entity", "sz_loan_account_no"], "left")
            .join(advance, ["entity", "sz_loan_account_no"], "left")
            .join(due, ["entity", "sz_loan_account_no"], "left")
            .join(asset, ["entity", "sz_application_no"], "left"))
    return render(rows, DEAL_LAYOUT)


# ---------------------------------------------------------------- customer data

CUSTOMER_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Customer ID", "customer_id", "party_customer_no"),
    take("Applicant Type", "applicant_type", "sz_appl_type_code"),
    take("Applicant Category", "applicant_category", "sz_appl_category_code"),
    derive("Category", "category", lambda: F.upper(F.trim(F.col("sz_lookup_desc"))), ["sz_lookup_desc"]),
    blank("Group Type", "group_type"),
    blank("Group Name", "group_name"),
    take("Individual Name", "individual_name", "sz_first_name"),
    take("Middle Name", "middle_name", "sz_middle_name"),
    take("Last Name", "last_name", "sz_last_name"),
    take("Gender", "gender", "c_gender"),
    const("Individual Category", "individual_category", "INDIVIDUAL"),
    derive("Constitution", "constitution", lambda: F.coalesce(F.col("sz_salary_typ"), F.col("sz_org_constitution")),
           ["sz_salary_typ", "sz_org_constitution"]),
    derive("Father_Husband_Name", "father_husband_name",
           lambda: F.trim(F.concat(F.coalesce(F.col("sz_fathers_full_name"), F.lit("")), F.lit(" "),
                                   F.coalesce(F.col("father_last_name"), F.lit("")))),
           ["sz_fathers_full_name", "father_last_name"]),
    take("Birth Date(DD-MM-YYYY)", "birth_date", "dt_birth_date", "date"),
    derive("Email", "email", lambda: fields.best_email("sz_email_id1", "sz_email"), ["sz_email_id1", "sz_email"]),
    take("Marital Status", "marital_status", "sz_marital_status"),
    derive("Pan No", "pan_no", lambda: F.coalesce(F.col("sz_id2"), F.col("sz_panno")), ["sz_id2", "sz_panno"]),
    take("Driving License Number", "driving_license_number", "sz_id3"),
    take("Industry", "industry", "ind_sz_industry_type"),
    take("Sub-Industry", "sub_industry", "sub_industry_type"),
    take("Voter ID Number", "voter_id_number", "sz_voter_id"),
    take("PassPort Number", "passport_number", "sz_id1"),
    take("Aadhaar/UID No", "aadhaar_uid_no", "sz_uid_no"),
    take("Other Relationship", "other_relationship", "sz_relation_to_main_applicant"),
    take("Educational Detail", "educational_detail", "sz_education_level"),
    blank("Residential Status", "residential_status"),
    blank("Citizenship", "citizenship"),
    blank("Registration no.", "registration_no"),
    take("Business Segment", "business_segment", "services_type"),
    blank("TIN No", "tin_no"),
    blank("Existing Customer", "existing_customer"),
    take("MOTHER_NAME", "mother_name", "sz_mother_maiden_name"),
    blank("Customer Risk Category", "customer_risk_category"),
    blank("Insurance Flag", "insurance_flag"),
    derive("CIBIL SCORE", "cibil_score", lambda: fields.upload_score("sz_cibil_score"), ["sz_cibil_score"], "int"),
    take("CKYC No", "ckyc_no", "sz_ckyc_id"),
    blank("TAN_NO", "tan_no"),
    take("Religion", "religion", "sz_religion"),
    take("Income", "income", "final_income", "decimal(18,2)"),
    take("Cersai ID", "cersai_id", "sz_cersai_sec_int_id"),
    derive("Caste", "caste", lambda: F.upper(F.trim(F.col("sz_lookup_desc"))), ["sz_lookup_desc"]),
    take("Occupation", "occupation", "sz_primary_occupation"),
]


def _listed_parties(book: Book, ids: DataFrame, role: str | None = None) -> DataFrame:
    """Listed loans joined to the parties of their application (optionally one role)."""
    loans = listed_loans(book, ids).select("entity", "sz_loan_account_no", "sz_application_no")
    parties = _he(book.applicants)
    if role:
        parties = applicants_by_role(parties, role)
    parties = parties.withColumnRenamed("sz_customer_no", "party_customer_no").drop("sz_loan_account_no")
    return loans.join(parties, ["entity", "sz_application_no"])


def upload_customer(book: Book, ids: DataFrame) -> DataFrame:
    """One row per party of any role of each listed loan (and per contact row)."""
    parties = _listed_parties(book, ids)
    apps = _he(book.applications).select("entity", "sz_application_no")
    contacts = _he(book.contacts).select("entity", "sz_application_no", "i_applicant_id", "sz_email_id1", "sz_email")
    asset = top_asset(_assets_of(book, listed_loans(book, ids)), ["sz_cersai_sec_int_id"]).select(
        "entity", "sz_application_no", "sz_cersai_sec_int_id")
    rows = (parties.join(apps, ["entity", "sz_application_no"])
            .join(contacts, ["entity", "sz_application_no", "i_applicant_id"], "left")
            .join(asset, ["entity", "sz_application_no"], "left"))
    return render(rows, CUSTOMER_LAYOUT)


# ---------------------------------------------------------------- address details

ADDRESS_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Customer ID", "customer_id", "party_customer_no"),
    const("Address Type", "address_type", "CURRENT"),
    take("Address Line1", "address_line1", "current_sz_address_1"),
    take("Address Line2", "address_line2", "current_sz_address_2"),
    take("Address Line3", "address_line3", "current_sz_address_3"),
    const("Country", "country", "INDIA"),
    blank("State_ID", "state_id"),
    blank("District_ID", "district_id"),
    blank("Tehsil", "tehsil"),
    take("Pincode", "pincode", "current_sz_postal_code"),
    blank("Landmark", "landmark"),
    blank("Area", "area"),
    take("City", "city", "current_city"),
    blank("Address Category", "address_category"),
    blank("Ownership Type", "ownership_type"),
    blank("Residence Duration", "residence_duration"),
    const("Correspondence Address Flag", "correspondence_address_flag", "Y"),
    take("State", "state", "current_state"),
    blank("District", "district"),
]


def upload_address(book: Book, ids: DataFrame) -> DataFrame:
    """One row per party of each listed loan that has a contact row (per contact row)."""
    contacts = _he(book.contacts).select("entity", "sz_application_no", "i_applicant_id", "current_sz_address_1",
                                         "current_sz_address_2", "current_sz_address_3", "current_sz_postal_code",
                                         "current_city", "current_state")
    rows = _listed_parties(book, ids).join(contacts, ["entity", "sz_application_no", "i_applicant_id"])
    return render(rows, ADDRESS_LAYOUT)


# ---------------------------------------------------------------- reference, management and bank details

REFERENCE_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Customer ID", "customer_id", "party_customer_no"),
    blank("First Name ", "first_name"),
    blank("Middle Name", "middle_name"),
    blank("Last Name ", "last_name"),
    blank("Relationship", "relationship"),
    blank("Mobile No", "mobile_no"),
    blank("LandLine No", "landline_no"),
    blank("Knowing Since (In Year)", "knowing_since_years"),
    blank("Address", "address"),
]

MANAGEMENT_LAYOUT = [
    take("Application Form No", "application_form_no", "sz_loan_account_no"),
    take("Customer ID", "customer_id", "party_customer_no"),
    blank("Salutation", "salutation"),
    blank("StakeHolder Name", "stakeholder_name"),
    blank("Management Type", "management_type"),
    blank("Date of Birth(DD-MM-YYYY)", "date_of_birth"),
    blank("Email ID", "email_id"),
    blank("Mobile No", "mobile_no"),
    blank("PAN No.", "pan_no"),
]

BANK_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Customer ID", "customer_id", "party_customer_no"),
    take("Bank", "bank", "sz_bank_name"),
    take("Bank Branch Name", "bank_branch_name", "sz_branch_name"),
    take("IFSC Code", "ifsc_code", "sz_ifsc"),
    blank("MICR Code", "micr_code"),
    take("Account No", "account_no", "sz_account_no"),
]


def upload_reference(book: Book, ids: DataFrame) -> DataFrame:
    """One row per borrower row of each listed loan; only the two keys are filled."""
    return render(_listed_parties(book, ids, "BORROWER"), REFERENCE_LAYOUT)


def upload_management(book: Book, ids: DataFrame) -> DataFrame:
    """One row per borrower row of each listed loan; only the two keys are filled."""
    return render(_listed_parties(book, ids, "BORROWER"), MANAGEMENT_LAYOUT)


def upload_bank(book: Book, ids: DataFrame) -> DataFrame:
    """One row per borrower of each listed loan with its repayment account.

    The account table keys applicants without the leading I or K that some
    applicant ids carry, so the prefix is stripped before the join.
    """
    borrowers = _listed_parties(book, ids, "BORROWER")
    return render(bank_lookup(borrowers, _he(book.bank_accounts), strip_prefix=True), BANK_LAYOUT)


# ---------------------------------------------------------------- assets

ASSET_LAYOUT = [
    take("Application Form No", "application_form_no", "sz_loan_account_no"),
    blank("Product Type", "product_type"),
    const("Quantity", "quantity", 1, "int"),
    take(" Price", "price", "a_i_tot_valuation", "decimal(18,2)"),
    blank("Tax Amount", "tax_amount"),
    blank("Invoice Amount", "invoice_amount"),
    blank("Invoice No", "invoice_no"),
    blank("Invoice Location", "invoice_location"),
    blank("Due Date DD-MM-YYYY", "due_date"),
    take("Asset Type", "asset_type", "sz_asset_type_code"),
    *[blank(h, n) for h, n in [
        ("Machine Description", "machine_description"), ("Machine Cost", "machine_cost"), ("Discount", "discount"),
        ("Machine Value", "machine_value"), ("Machine Security Margin", "machine_security_margin"),
        ("Machine Make", "machine_make"), ("Machine Model", "machine_model"), ("Machine Type", "machine_type"),
        ("Machinery Owner", "machinery_owner"), ("Year Of Manufacturing", "year_of_manufacturing"),
        ("Identification Number", "identification_number"), ("Asset Nature", "asset_nature"),
        ("Manufacturer", "manufacturer"), ("Supplier", "supplier"), ("Invoice Date DD_MM_YYYY", "invoice_date"),
        ("Security Type", "security_type")]],
    take("Address Line1", "address_line1", "sz_address_1"),
    take("Address Line2", "address_line2", "sz_address_2"),
    take("Address Line3", "address_line3", "sz_address_3"),
    const("Country", "country", "INDIA"),
    take("State", "state"),
    take("District/City", "district_city", "city"),
    take("Tehsil", "tehsil", "taluka"),
    take("Pincode", "pincode", "sz_postal_code"),
    blank("Standard", "standard"),
    take("Property Description", "property_description", "sz_description"),
    take("Property Owner", "property_owner", "property_owner_name"),
    derive("Property Address", "property_address",
           lambda: fields.format_address("sz_address_1", "city", "state", sep=", ", trim=True),
           ["sz_address_1", "city", "state"]),
    take("Property Type", "property_type"),
    blank("Property Title", "property_title"),
    take("Property Status", "property_status", "property_occupation"),
    take("Carpet Area", "carpet_area", "f_carpet_area", "double"),
    blank("Property Construction", "property_construction"),
    take("Property Area", "property_area", "f_builtarea", "double"),
    take("Property Value", "property_value", "a_i_tot_valuation", "decimal(18,2)"),
    blank("Document Value", "document_value"),
    blank("Technical Val1", "technical_val1"),
    blank("Technical Val2", "technical_val2"),
    blank("Valuation MethodId", "valuation_method_id"),
    take("Valuation Amount", "valuation_amount", "a_i_tot_valuation", "decimal(18,2)"),
    *[blank(h, n) for h, n in [
        ("Collateral Security Margin", "collateral_security_margin"), ("Asset Level", "asset_level"),
        ("Additional Construction", "additional_construction"), ("Machine Collateral Cost", "machine_collateral_cost"),
        ("Asset Collateral Class", "asset_collateral_class"), ("Reff Asset Id", "reff_asset_id")]],
    take("Urban / Rural (as per Census 2011)", "urban_rural", "sz_area_type"),
    blank("Asset Insurance", "asset_insurance"),
    take("Name of Town/Village/City", "town"),
]


def upload_asset(book: Book, ids: DataFrame) -> DataFrame:
    """One row for every collateral asset of each listed loan."""
    loans = listed_loans(book, ids).select("entity", "sz_loan_account_no", "sz_application_no")
    assets = _he(book.assets).filter(F.col("sz_application_no").isNotNull())
    return render(loans.join(assets, ["entity", "sz_application_no"]), ASSET_LAYOUT)


CHARGE_LAYOUT = [blank(h, n) for h, n in [
    ("Application Form No.", "application_form_no"), ("Charge Type", "charge_type"), ("Charge Code", "charge_code"),
    ("Business Partner Type", "business_partner_type"), ("Business Partner Name", "business_partner_name"),
    ("Tax Inclusive", "tax_inclusive"), ("Tax Rate1", "tax_rate1"), ("Tax Rate2", "tax_rate2"),
    ("Charge Amount", "charge_amount"), ("Final Amount", "final_amount"),
    ("Charge Calculated On", "charge_calculated_on"), ("Charge Method", "charge_method")]]


def upload_charge(book: Book) -> DataFrame:
    """The charge sheet: the template's twelve columns and no rows (the book holds no charges)."""
    return render(book.loans.limit(0), CHARGE_LAYOUT)


# ---------------------------------------------------------------- disbursals and instalments

DISBURSAL_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Disbursal Date DD-MM-YYYY", "disbursal_date", "dt_disb_date", "date"),
    blank("Maker Remarks", "maker_remarks"),
    blank("Author Remarks", "author_remarks"),
    blank("Disbursal To", "disbursal_to"),
    take("Customer ID", "customer_id", "party_customer_no"),
    take("Disbursal Amount", "disbursal_amount", "f_tranche_amt", "decimal(18,2)"),
    blank("Adjust Total Payable", "adjust_total_payable"),
    blank("Adjust Total Receivable", "adjust_total_receivable"),
    take("Net Amount", "net_amount", "net_disb_amt", "decimal(18,2)"),
    take("Final Disbursal", "final_disbursal", "c_final_disb_yn"),
    blank("Loan Curtailment", "loan_curtailment"),
    blank("Pay To", "pay_to"),
    blank("Payee Name", "payee_name"),
    const("Payment Mode", "payment_mode", "NACH"),
    take("Payment Date DD-MM-YYYY", "payment_date", "dt_disb_date", "date"),
    blank("Instrument No", "instrument_no"),
    blank("Instrument Date DD-MM-YYYY", "instrument_date"),
    take("Bank Account", "bank_account", "sz_account_no"),
    blank("Bank Id", "bank_id"),
    blank("Branch Id", "branch_id"),
    blank("MICR Code", "micr_code"),
    take("IFSC Code", "ifsc_code", "sz_ifsc"),
    take("Payment Amount", "payment_amount", "net_disb_amt", "decimal(18,2)"),
    blank("Tds Amount", "tds_amount"),
    blank("Remarks", "remarks"),
    blank("Payment Flag", "payment_flag"),
    take("Disbursal Flag", "disbursal_flag", "c_final_disb_yn"),
]


def upload_disbursal(book: Book, ids: DataFrame) -> DataFrame:
    """One row per tranche of each listed loan (and per borrower row), with the borrower's account."""
    disb = listed(book.disbursements, ids).select(
        "entity", "sz_loan_account_no", "sz_application_no", "i_tranch_srno", "dt_disb_date", "f_tranche_amt",
        "net_disb_amt", "c_final_disb_yn")
    borrowers = applicants_by_role(_he(book.applicants)).select(
        "entity", "sz_application_no", "i_applicant_id", F.col("sz_customer_no").alias("party_customer_no"))
    rows = bank_lookup(disb.join(borrowers, ["entity", "sz_application_no"], "left"), _he(book.bank_accounts),
                       strip_prefix=True)
    return render(rows, DISBURSAL_LAYOUT)


DISBURSAL_SCHEDULE_LAYOUT = [
    take("Application Form No.", "application_form_no", "sz_loan_account_no"),
    take("Tranche", "i_tranch_srno", "i_tranch_srno", "int"),
    take("No Of Disbursal", "no_of_disbursal", "tranche_count", "bigint"),
    take("Date Of Disbursal DD-MM-YYYY", "date_of_disbursal", "dt_disb_date", "date"),
    take("Description", "description", "loan_purpose"),
    take("Amount", "amount", "f_tranche_amt", "decimal(18,2)"),
]


def upload_disbursal_schedule(book: Book, ids: DataFrame) -> DataFrame:
    """One row per tranche of each listed loan, with the loan's tranche count.

    The count is a grouped aggregate joined back on the loan key, which keeps
    every loan's tranches together without a window over the whole list.
    """
    disb = listed(book.disbursements, ids)
    counts = disb.groupBy("entity", "sz_loan_account_no").agg(F.count(F.lit(1)).alias("tranche_count"))
    return render(disb.join(counts, ["entity", "sz_loan_account_no"]), DISBURSAL_SCHEDULE_LAYOUT)


INSTALLMENT_LAYOUT = [
    take("Application Form No", "application_form_no", "sz_loan_account_no"),
    take("Installment No", "installment_no", "i_installment_no", "int"),
    take("Installment Date", "installment_date", "dt_installmentdue", "date"),
    derive("Installment Amount", "installment_amount", lambda: F.col("principal_amt") + F.col("interest_amt"),
           ["principal_amt", "interest_amt"], "decimal(19,2)"),
    take("Principal Amount", "principal_amount", "principal_amt", "decimal(18,2)"),
    take("Interest Amount", "interest_amount", "interest_amt", "decimal(18,2)"),
    take("Closing POS", "closing_pos", "f_closing_bal", "decimal(18,2)"),
]


def upload_installment(book: Book, ids: DataFrame) -> DataFrame:
    """Every stored instalment of each listed loan; nothing is amortised."""
    return render(listed(book.installments, ids), INSTALLMENT_LAYOUT)


# Sheets of the upload bundle, in template order, with the columns each is sorted by.
UPLOAD_SHEETS = [
    ("Deal and Loan data", "deal", DEAL_LAYOUT, ["application_form_no"]),
    ("Customer Data", "customer", CUSTOMER_LAYOUT, ["application_form_no", "customer_id"]),
    ("Address Details", "address", ADDRESS_LAYOUT, ["application_form_no", "customer_id"]),
    ("Reference Details", "reference", REFERENCE_LAYOUT, ["application_form_no"]),
    ("Bank Details", "bank", BANK_LAYOUT, ["application_form_no"]),
    ("Management Details", "management", MANAGEMENT_LAYOUT, ["application_form_no"]),
    ("AssetCollateralDetails", "asset", ASSET_LAYOUT, ["application_form_no"]),
    ("UploadChargeDetails", "charge", CHARGE_LAYOUT, []),
    ("Upload Disbursal Data", "disbursal", DISBURSAL_LAYOUT, ["application_form_no", "disbursal_date"]),
    ("Upload Disbursal Schedule", "disbursal_schedule", DISBURSAL_SCHEDULE_LAYOUT,
     ["application_form_no", "i_tranch_srno"]),
    ("Upload Installment Plan", "installment", INSTALLMENT_LAYOUT, ["application_form_no", "installment_no"]),
]


# The buyer's template headers. The tranche number only sorts and identifies the schedule's rows.
TEMPLATE_HEADERS = {key: [f.header for f in layout if f.name != "i_tranch_srno"] for _, key, layout, _ in UPLOAD_SHEETS}


def sheet_builders(book: Book, ids: DataFrame, as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    """What builds each of the eleven sheets for one sale list, in template order."""
    return {
        "deal": lambda: upload_deal(book, ids, as_of),
        "customer": lambda: upload_customer(book, ids),
        "address": lambda: upload_address(book, ids),
        "reference": lambda: upload_reference(book, ids),
        "bank": lambda: upload_bank(book, ids),
        "management": lambda: upload_management(book, ids),
        "asset": lambda: upload_asset(book, ids),
        "charge": lambda: upload_charge(book),
        "disbursal": lambda: upload_disbursal(book, ids),
        "disbursal_schedule": lambda: upload_disbursal_schedule(book, ids),
        "installment": lambda: upload_installment(book, ids),
    }


def upload_sheets(book: Book, ids: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    return {key: build() for key, build in sheet_builders(book, ids, as_of).items()}
