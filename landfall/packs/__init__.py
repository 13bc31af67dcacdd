"""Jobs that load raw landing data into typed, keyed tables for fourteen source types."""

from landfall.packs import (
    attribution,
    chat,
    code,
    crm,
    grid,
    helpdesk,
    historian,
    imaging,
    leads,
    mail,
    polls,
    product,
    surveys,
    web,
)

_MODULES = (
    attribution,
    chat,
    code,
    crm,
    grid,
    helpdesk,
    historian,
    imaging,
    leads,
    mail,
    polls,
    product,
    surveys,
    web,
)

PACKS = {module.PACK.name: module.PACK for module in _MODULES}
