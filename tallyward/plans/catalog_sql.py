"""SQL equivalent of the summary returned by the warehouse catalog publish job."""

from tallyward.model import MODEL_TABLES
from tallyward.plans.alerts_sql import ALERTS_STATUS
from tallyward.plans.dashboard_sql import DASHBOARD_REFRESH
from tallyward.plans.items_sql import ROW_HASH
from tallyward.plans.reconciliation_sql import ORDER_RECON

_MODEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{spec.name}', 'TABLE', count(*), NULL FROM {spec.name}"
    for spec in MODEL_TABLES
)

WAREHOUSE_CATALOG_PUBLISH = f"""
SELECT dataset AS object_name, 'VIEW' AS object_type, row_count, control_total FROM ({DASHBOARD_REFRESH})
UNION ALL SELECT 'order_recon', 'VIEW', count(*), count(*) FILTER (is_discrepant = 1) FROM ({ORDER_RECON})
UNION ALL SELECT 'alerts', 'TABLE', count(*), NULL FROM ({ALERTS_STATUS})
UNION ALL SELECT 'audit_item_stored', 'TABLE', count(*), count(*) FILTER (row_hash = {ROW_HASH}) FROM audit_item_stored
UNION ALL {_MODEL_COUNTS}
"""
