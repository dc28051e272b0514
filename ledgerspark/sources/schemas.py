"""Fixed schemas of the ERP tables. Reading with an explicit schema keeps
jobs independent of whatever a file happens to infer and fails loudly when
a feed changes shape."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 4)
L, S, B, D, TS, I = T.LongType(), T.StringType(), T.BooleanType(), T.DateType(), T.TimestampType(), T.IntegerType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "accounts": _schema(("id", L), ("company_id", L), ("code", S), ("name", S), ("account_type", S),
                        ("reconcile", B), ("include_initial_balance", B), ("centralized", B), ("is_vat", B),
                        ("currency", S), ("deprecated", B)),
    "taxes": _schema(("id", L), ("company_id", L), ("name", S), ("amount", QTY), ("amount_type", S),
                     ("type_tax_use", S), ("price_include", B), ("parent_id", L), ("tag_ids", T.ArrayType(L)),
                     ("cash_basis", B), ("account_id", L), ("active", B)),
    "products": _schema(("id", L), ("default_code", S), ("name", T.MapType(S, S)), ("categ_id", L),
                        ("category_name", S), ("department", S), ("type", S), ("is_storable", B),
                        ("is_vehicle", B), ("active", B), ("standard_price", QTY), ("list_price", QTY),
                        ("asset_method", S), ("asset_method_number", I), ("asset_method_period", I),
                        ("asset_prorata", B), ("asset_factor", QTY)),
    "partners": _schema(("id", L), ("name", S), ("is_company", B), ("customer_type", S), ("customer_code", S),
                        ("vat", S), ("phone", S), ("email", S), ("country_code", S),
                        ("category_ids", T.ArrayType(L)), ("credit_limit_active", B), ("credit_warning", MONEY),
                        ("credit_blocking", MONEY), ("active", B), ("create_date", TS)),
    "journal_lines": _schema(("id", L), ("move_id", L), ("move_name", S), ("move_type", S), ("state", S),
                             ("company_id", L), ("journal_id", L), ("journal_type", S), ("account_id", L),
                             ("partner_id", L), ("product_id", L), ("job_id", L), ("date", D),
                             ("invoice_date", D), ("due_date", D), ("display_type", S), ("name", S), ("ref", S),
                             ("debit", MONEY), ("credit", MONEY), ("currency", S), ("amount_currency", MONEY),
                             ("quantity", QTY), ("price_unit", QTY), ("discount", MONEY),
                             ("discount_fixed", QTY), ("tax_line_id", L), ("tax_ids", T.ArrayType(L)),
                             ("tax_exigible", B), ("analytic_distribution", T.MapType(S, MONEY)),
                             ("create_date", TS), ("write_date", TS)),
    "matches": _schema(("id", L), ("debit_move_id", L), ("credit_move_id", L), ("amount", MONEY),
                       ("debit_amount_currency", MONEY), ("credit_amount_currency", MONEY), ("max_date", D),
                       ("full_reconcile_id", L), ("company_id", L), ("create_date", TS)),
    "statement_files": _schema(("file_id", L), ("file_name", S), ("format", S), ("company_id", L),
                               ("journal_id", L), ("received_at", TS), ("content", S)),
    "stock_moves": _schema(("id", L), ("reference", S), ("product_id", L), ("company_id", L),
                           ("location_id", L), ("location_dest_id", L), ("location_usage", S),
                           ("location_dest_usage", S), ("warehouse_id", L), ("date", TS), ("state", S),
                           ("quantity", QTY), ("price_unit", QTY), ("remaining_qty", QTY),
                           ("remaining_value", MONEY), ("partner_id", L), ("job_id", L)),
    "jobs": _schema(("id", L), ("name", S), ("company_id", L), ("partner_id", L), ("insurer_id", L),
                    ("is_claim", B), ("excess_amount", MONEY), ("vehicle_plate", S), ("vin_sn", S),
                    ("odometer", I), ("state", S), ("job_card_stage", S), ("created_at", TS),
                    ("completed_at", TS)),
    "job_lines": _schema(("id", L), ("job_id", L), ("department", S), ("product_id", L), ("description", S),
                         ("quantity", QTY), ("price_unit", QTY), ("discount", MONEY),
                         ("tax_ids", T.ArrayType(L)), ("line_state", S), ("invoiced", B),
                         ("assigned_hours", QTY)),
    "employees": _schema(("id", L), ("name", S), ("work_email", S), ("company_id", L), ("department_id", L),
                         ("department_name", S), ("parent_id", L), ("job_title", S), ("birthday", D),
                         ("joining_date", D), ("resign_date", D), ("active", B), ("contract_id", L),
                         ("contract_state", S), ("wage", MONEY), ("contract_start", D), ("contract_end", D),
                         ("notice_days", I), ("id_card_expiry", D), ("passport_expiry", D)),
    "leaves": _schema(("id", L), ("employee_id", L), ("leave_type", S), ("state", S), ("date_from", TS),
                      ("date_to", TS), ("number_of_days", QTY), ("name", S), ("create_date", TS)),
    "vehicles": _schema(("id", L), ("in_stock", B), ("plate", S), ("vin_sn", S), ("model", S), ("partner_id", L),
                        ("contracts", T.ArrayType(_schema(
                            ("id", L), ("state", S), ("start_date", D), ("end_date", D), ("service_ids", T.ArrayType(L)),
                            ("uses", T.ArrayType(_schema(("job_id", L), ("move_id", L), ("service_ids", T.ArrayType(L)))))))),
                        ("name", S), ("product_code", S), ("vehicle_type", S), ("year_model", S),
                        ("landing_price", MONEY), ("sales_price", MONEY), ("quantity", QTY)),
    "desk_lines": _schema(("id", L), ("kind", S), ("document_id", L), ("company_id", L), ("partner_id", L),
                          ("job_id", L), ("state", S), ("department", S), ("product_id", L), ("description", S),
                          ("quantity", QTY), ("price_unit", QTY), ("ticked", B), ("vendor_ids", T.ArrayType(L)),
                          ("valid_from", D), ("valid_to", D), ("phone", S)),
}
