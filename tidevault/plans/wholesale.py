"""Wholesale data model, loaded from order tables with integer keys rather than from Kafka."""

from tidevault.plans.specs import (
    Dimension,
    DimensionKey,
    Entity,
    Fact,
    Hub,
    Link,
    Model,
    Reference,
    Satellite,
)

HUB_CUSTOMER = Hub("customer", "c_custkey")
SAT_CUSTOMER = Satellite(
    HUB_CUSTOMER,
    ("c_name", "c_nationkey", "c_acctbal", "c_mktsegment"),
    event_time=None,
)

HUB_ORDER = Hub("order", "o_orderkey")
SAT_ORDER = Satellite(
    HUB_ORDER,
    ("o_orderstatus", "o_totalprice", "o_orderpriority"),
    event_time="o_orderdate",
)
LINK_ORDER = Link(HUB_ORDER, (Reference(HUB_CUSTOMER, "o_custkey"),))

ENTITIES_BY_SOURCE_TABLE = {
    "customer": Entity(HUB_CUSTOMER, (SAT_CUSTOMER,)),
    "orders": Entity(HUB_ORDER, (SAT_ORDER,), (LINK_ORDER,)),
}

DIM_CUSTOMER = Dimension("dim_customer", SAT_CUSTOMER, SAT_CUSTOMER.attributes)
FACT_ORDERS = Fact(
    "fact_orders",
    SAT_ORDER,
    ("o_totalprice",),
    (DimensionKey(LINK_ORDER, DIM_CUSTOMER),),
)

MODEL = Model(dimensions=(DIM_CUSTOMER,), facts=(FACT_ORDERS,))
