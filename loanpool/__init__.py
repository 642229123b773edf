"""loanpool: choose, document and audit loan pools for sale, on Spark.

The package builds per-loan features from a lender's loan book, screens loans
against buyer policies with the reason for every rejection, produces the
buyers' fixed-layout loan tapes and audits those tapes, all as DataFrame
transformations that Catalyst plans and Spark runs at cluster scale.
"""

__version__ = "0.1.0"
