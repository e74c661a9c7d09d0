import pytest

from streamvault.model import FieldSpec, ForeignKey, HubSpec, LinkSpec, SatelliteSpec, TopicSpec, VaultModel
from streamvault.plans.policy_model import vault_model
from tests.helpers import CLAIMS


def test_shipped_model_is_derived_by_rule():
    policies = TopicSpec("policies", (FieldSpec("policy_id", "string", "business_key"),
                                      FieldSpec("customer_id", "string", "foreign_key"),
                                      FieldSpec("premium_amount", "double"), FieldSpec("event_id", "string", "event"),
                                      FieldSpec("event_timestamp", "timestamp", "event"), FieldSpec("event_type", "string", "event")))
    customers = TopicSpec("customers", (FieldSpec("customer_id", "string", "business_key"), FieldSpec("name", "string"),
                                        FieldSpec("event_id", "string", "event"), FieldSpec("event_timestamp", "timestamp", "event"),
                                        FieldSpec("event_type", "string", "event")))
    model = vault_model((policies, customers))
    assert [h.table for h in model.hubs] == ["hub_policy", "hub_customer"]
    assert model.satellite("sat_policy").attributes == ("premium_amount", "event_type", "event_id")
    link = model.link("link_policy_customer")
    assert link.hash_key == "policy_customer_link_hash_key"
    assert link.foreign_keys == (ForeignKey("customer_id", "customer_hash_key", "hub_customer"),)
    assert [d.table for d in model.dimensions] == ["dim_customer", "dim_policy"]
    fact = model.fact("fact_policies")
    assert [fd.dimension for fd in fact.dimensions] == ["dim_customer"]


def test_invalid_specs_are_rejected():
    with pytest.raises(ValueError):
        FieldSpec("x", "decimal")
    with pytest.raises(ValueError):
        FieldSpec("x", "string", "measure")
    hub = HubSpec("hub_claim", "claims", "claim_id", "claim_hash_key")
    bad_link = LinkSpec("l", "claims", "hub_claim", "lk", "claim_id", "claim_hash_key", (ForeignKey("nope", "x_hash_key", "hub_claim"),))
    with pytest.raises(ValueError):
        VaultModel((CLAIMS,), (hub,), (), (bad_link,)).validate()
    two_hubs = (hub, HubSpec("hub_claim2", "claims", "claim_id", "claim2_hash_key"))
    with pytest.raises(ValueError):
        VaultModel((CLAIMS,), two_hubs, (), ()).validate()
    bad_sat = SatelliteSpec("s", "claims", "hub_claim", "claim_hash_key", ("missing",))
    with pytest.raises(ValueError):
        VaultModel((CLAIMS,), (hub,), (bad_sat,), ()).validate()
    no_key = TopicSpec("t", (FieldSpec("a", "string"),))
    with pytest.raises(ValueError):
        no_key.business_key
