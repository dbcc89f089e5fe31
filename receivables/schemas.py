"""Declared schemas of the five source tables and the report output schemas.

Columns are bound by name, never by position. Every column is nullable: the
sources are views over hand-kept data and no operator relies on a key being
filled except where it joins.
"""

from __future__ import annotations

from pyspark.sql import types as T

INVOICES = T.StructType(
    [
        T.StructField("invoice_key", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("issued_at", T.StringType()),
        T.StructField("submitted_on", T.StringType()),
        T.StructField("paid_on", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("payer_id", T.LongType()),
        T.StructField("service_id", T.LongType()),
    ]
)

INVOICE_TAGS = T.StructType(
    [
        T.StructField("invoice_key", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

PAYERS = T.StructType(
    [
        T.StructField("payer_id", T.LongType()),
        T.StructField("payer_name", T.StringType()),
    ]
)

SERVICES = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("assistant_id", T.LongType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("activated_on", T.DateType()),
    ]
)

ASSIGNMENTS = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("started_on", T.DateType()),
        T.StructField("ended_on", T.DateType()),
    ]
)

# Log of status changes: one row per change, kept apart from the source relations.
STATUS_LOG = T.StructType(
    [
        T.StructField("invoice_key", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

SOURCE_TABLES: dict[str, T.StructType] = {
    "invoices": INVOICES,
    "invoice_tags": INVOICE_TAGS,
    "payers": PAYERS,
    "services": SERVICES,
    "assignments": ASSIGNMENTS,
}

# Columns each table is joined on; a report cannot run when one is unusable.
JOIN_KEYS: dict[str, tuple[str, ...]] = {
    "invoices": ("invoice_key", "payer_id", "service_id"),
    "invoice_tags": ("invoice_key",),
    "payers": ("payer_id",),
    "services": ("service_id",),
    "assignments": ("service_id",),
}

INVOICE_COLUMNS = [f.name for f in INVOICES.fields]

# Output columns of the reports, in display order.
OVERDUE_COLUMNS = [
    "invoice_no", "amount", "issued_on", "submitted_on", "age_days", "status",
    "period", "payer_name", "student", "follow_up", "notes", "tag",
]
PENDING_COLUMNS = [c for c in OVERDUE_COLUMNS if c != "follow_up"]
COLLECTED_COLUMNS = [
    "invoice_no", "amount", "issued_on", "submitted_on", "paid_on", "status",
    "period", "payer_name", "student", "follow_up", "notes", "tag",
]
LATE_COLUMNS = [
    "invoice_no", "amount", "issued_on", "submitted_on", "paid_on", "days_to_payment",
    "status", "period", "payer_name", "student", "follow_up", "notes", "tag",
]
UNSTAFFED_COLUMNS = ["service_id", "student", "last_end_label", "gap_days"]
REJECTED_COLUMNS = ["invoice_no", "raw_value"]

# Display headers of the workbook the reports replace, per report, in column
# order. They are applied only when a bundle is written with labels.
LABELS: dict[str, list[str]] = {
    "overdue_invoices": [
        "ID_Factura", "Importe", "Fecha de fact.", "Fecha envío OS",
        "Días desde fecha de fact.", "Estado", "Periodo", "OS", "Alumno",
        "A Indyco", "Observaciones", "Etiqueta",
    ],
    "pending_ageing": [
        "ID_Factura", "Importe", "Fecha de fact.", "Fecha envío OS",
        "Días desde fecha de fact.", "Estado", "Periodo", "OS", "Alumno",
        "Observaciones", "Etiqueta",
    ],
    "collected_on_time": [
        "ID_Factura", "Importe", "Fecha de fact.", "Fecha envío OS", "Fecha de cobro",
        "Estado", "Periodo", "OS", "Alumno", "A Indyco", "Observaciones", "Etiqueta",
    ],
    "unstaffed_services": ["PRESTACION ID", "ALUMNO", "FEC. DE ÚLTIMA BAJA", "DÍAS SIN PA"],
}
