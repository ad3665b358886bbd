"""Allowed values for labels, the registry and the published report."""

# Headline event types, and the default used when the type is unknown.
EVENT_TYPES = ("M&A", "Captação", "IPO", "Distress", "Regulatório", "Resultado", "Tese")
DEFAULT_EVENT_TYPE = "Tese"
DEAL_TYPES = ("M&A", "Captação", "IPO")

TRENDS = ("up", "down", "flat")

# Registry status codes: void, active, suspended, unfit, closed.
STATUSES = ("1", "2", "3", "4", "8")
STATUS_ACTIVE = "2"
STATUS_CLOSED = "8"

# Company size classes from smallest to largest, with the spellings found in registry releases.
SIZE_SPELLINGS = {
    "ME": ("1", "01", "micro empresa"),
    "EPP": ("3", "03", "empresa de pequeno porte"),
    "DEMAIS": ("5", "05", "demais"),
}
SIZE_CLASSES = tuple(SIZE_SPELLINGS)

# Portuguese month abbreviations, as shown in the report.
MONTH_LABELS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)
