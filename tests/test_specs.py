import pytest

from tidevault.plans import insurer
from tidevault.plans.specs import (
    Dimension,
    DimensionKey,
    Entity,
    Fact,
    Grain,
    Model,
    Satellite,
    Topic,
)

INVALID_SPECS = {
    "uses colour": lambda: Dimension("dim", insurer.SAT_AGENT, ("colour",)),
    "uses region": lambda: Satellite(insurer.HUB_AGENT, ("name",), hashed=("region",)),
    "uses agent_id, experience": lambda: Topic(
        "t", insurer.CLAIMS.schema, insurer.AGENTS.entity
    ),
    "uses dim_policy": lambda: Model(facts=(insurer.FACT_CLAIMS,)),
    "uses policy_id": lambda: Fact(
        "fact", insurer.SAT_CLAIM, (), insurer.FACT_CLAIMS.keys, Grain.CURRENT
    ),
    "must belong to hub_agent": lambda: Entity(insurer.HUB_AGENT, (insurer.SAT_CLAIM,)),
    "must belong to hub_risk": lambda: Fact(
        "fact", insurer.SAT_RISK, (), insurer.FACT_CLAIMS.keys
    ),
    "exactly one reference": lambda: DimensionKey(
        insurer.LINK_CLAIM, insurer.DIM_AGENT
    ),
    "declared twice": lambda: insurer.MODEL.extended(topics=[insurer.CLAIMS]),
}


@pytest.mark.parametrize("message", INVALID_SPECS)
def test_invalid_spec_raises_on_construction(message):
    with pytest.raises(ValueError, match=message):
        INVALID_SPECS[message]()


def test_table_and_hash_key_names_are_derived_from_entity():
    hub, satellite, link = insurer.PAYMENTS.entity.tables
    assert (hub.table, hub.hash_key) == ("hub_payment", "payment_hash_key")
    assert satellite.table == "sat_payment"
    assert (link.table, link.hash_key) == (
        "link_payment_policy",
        "payment_policy_link_hash_key",
    )
