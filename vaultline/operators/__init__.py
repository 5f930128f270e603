"""DataFrame operators: staging, raw vault loaders and business views."""

from vaultline.operators.business import HubRef, business_hub, business_link, business_sat, live_keys
from vaultline.operators.esat import esat
from vaultline.operators.hub import hub, link
from vaultline.operators.msat import msat
from vaultline.operators.sat import sat
from vaultline.operators.staging import ghost_record, stage, with_ghost

__all__ = [
    "HubRef",
    "business_hub",
    "business_link",
    "business_sat",
    "esat",
    "ghost_record",
    "hub",
    "link",
    "live_keys",
    "msat",
    "sat",
    "stage",
    "with_ghost",
]
