"""Groups of loans that must be sold together.

Loans are tied by a shared customer or by an earlier application that one of them
names, and ties chain. Ties are kept as links between a loan and the customer or
application it shares, so a customer with n loans gives n links, not a link for
every pair of its loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpool.operators.components import connected_components
from loanpool.operators.customer import join_totals, share_of
from loanpool.operators.universe import applicants_by_role


def loan_links(loans: DataFrame, applications: DataFrame, applicants: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between each loan (``_loan``) and the customers and applications it is tied to.

    An application ties loans only when some loan names it and some loan was made on it.
    """
    application = ["entity", "sz_application_no"]
    customers = loans.where("sz_customer_no is not null").select(
        F.col("_loan").alias("a"), F.concat(F.lit("customer\t"), "sz_customer_no").alias("b"))
    earlier = (applications.select(*application, "sz_exist_apln_no")
               .union(applicants_by_role(applicants).select(*application, "sz_exist_apln_no"))
               .where("sz_exist_apln_no is not null"))
    naming = loans.select("_loan", *application).join(earlier, application).select("_loan", F.col("sz_exist_apln_no").alias("_named"))
    made_on = loans.select("_loan", F.col("sz_application_no").alias("_named"))
    tied = naming.join(made_on, "_named", "left_semi").unionByName(made_on.join(naming, "_named", "left_semi"))
    return customers.union(tied.select("_loan", F.concat(F.lit("application\t"), "_named")))


def linked_loan_groups(loans: DataFrame, applications: DataFrame, applicants: DataFrame) -> DataFrame:
    """Per loan: the smallest ``entity:loan number`` of its group, and the group's loans and principal.

    A loan without ties is a group of its own.
    """
    base = loans.withColumn("_loan", F.concat_ws(":", "entity", "sz_loan_account_no"))
    groups = connected_components(loan_links(base, applications, applicants)).withColumnsRenamed({"node": "_loan", "root": "_group"})
    rows = (base.select("entity", "sz_loan_account_no", "_loan", "principal_outstanding").join(groups, "_loan", "left")
            .withColumn("_group", F.coalesce("_group", "_loan")).withColumn("_share", share_of("_loan")))
    # One group can hold a large part of the book.
    out = join_totals(rows, rows, ["_group"],
                      [F.min("_loan").alias("_first"), F.count("*").alias("_loans"), F.sum("principal_outstanding").alias("_pos")],
                      {"group_id": F.min("_first"), "group_loans": F.sum("_loans"), "_total": F.sum("_pos")})
    return out.select("entity", "sz_loan_account_no", "group_id", "group_loans",
                      F.coalesce("_total", F.lit(0)).cast("decimal(18,2)").alias("group_principal"))
