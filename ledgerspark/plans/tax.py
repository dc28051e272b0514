"""Tax and invoicing reports."""

from __future__ import annotations

from ..functions.reuse import reuse
from ..operators import invoicing as inv
from ..operators import tax
from ..streaming.jobs import EntryPoster
from . import params as P
from .common import Tables, lasting_dir


def vat_report(spark, base_dir):
    t = Tables(spark, base_dir)
    return tax.vat_report(t.journal_lines, t.taxes, P.DATE_FROM, P.DATE_TO)


def vat_by_tag(spark, base_dir):
    t = Tables(spark, base_dir)
    return tax.vat_by_tag(tax.vat_report(t.journal_lines, t.taxes, P.DATE_FROM, P.DATE_TO), t.taxes)


def tax_summary(spark, base_dir):
    t = Tables(spark, base_dir)
    return tax.tax_summary(t.journal_lines, t.taxes, P.DATE_FROM, P.DATE_TO)


def tax_comparison(spark, base_dir):
    t = Tables(spark, base_dir)
    return tax.tax_comparison(t.journal_lines, t.taxes, P.DATE_FROM, P.DATE_TO, P.COMPARE_PERIODS, "year")


def vat_return(spark, base_dir):
    t = Tables(spark, base_dir)
    return tax.vat_return(t.journal_lines, t.taxes, t.accounts, P.DATE_FROM, P.DATE_TO)


def vat_transactions(spark, base_dir):
    t = Tables(spark, base_dir)
    return tax.vat_transactions(t.journal_lines, t.partners, P.DATE_FROM, P.DATE_TO)


def vat_settlement_entries(spark, base_dir):
    """Settlement entries for the VAT payable of the period, one payment or
    refund request per company dated at the period end."""
    t = Tables(spark, base_dir)
    ret = tax.vat_return(t.journal_lines, t.taxes, t.accounts, P.DATE_FROM, P.DATE_TO)
    return tax.vat_settlement_entries(tax.settlement_requests(ret, t.accounts, P.DATE_TO))


def invoice_discount_check(spark, base_dir):
    return inv.invoice_discount_check(Tables(spark, base_dir).journal_lines)


def insurance_excess(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.insurance_excess(t.jobs, t.job_lines)


def consolidated_invoices(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.consolidated_invoices(t.journal_lines, t.matches, P.DATE_FROM, P.DATE_TO)


def settlement_payments(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.settlement_payments(t.journal_lines, t.matches)


def deferred_revenue(spark, base_dir):
    """Revenue spread over time; entries of due instalments are posted
    once, however often the job runs."""
    t = Tables(spark, base_dir)
    plan = reuse(inv.deferred_revenue(t.journal_lines, t.products, P.DEFERRALS, P.AS_OF))
    poster = EntryPoster(spark, f"{lasting_dir(spark, base_dir, 'deferred_revenue')}/entries")
    poster.post(inv.deferred_revenue_entries(plan, t.accounts))
    return plan.drop("account_id")
