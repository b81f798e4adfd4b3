"""Hand-made transaction rows that probe each rule; made up for the tests."""

from ledgerflow.schema import TRANSACTION_COLUMNS

BASE = dict(
    step=1, type="TRANSFER", amount=10.0, nameOrig="C0", oldbalanceOrg=100.0, newbalanceOrig=90.0,
    nameDest="C1", oldbalanceDest=0.0, newbalanceDest=10.0, isFraud=0, isFlaggedFraud=0,
)

NAN = float("nan")

# case -> (changes to the base row, kept by the gate?, rules whose verdict is not TRUE)
CASES = {
    "e01": ({}, True, []),
    "e02": ({"nameDest": "M1", "newbalanceDest": 0.0}, True, []),
    "e03": ({"nameDest": "M1"}, False, ["rule_merchant"]),
    "e04": ({"nameDest": "M1", "oldbalanceDest": 5.0, "newbalanceDest": 0.0}, False, ["rule_merchant"]),
    "e05": ({"nameDest": "m1"}, True, []),
    "e06": ({"nameDest": None}, False, ["rule_merchant"]),
    "e07": ({"nameDest": None, "newbalanceDest": 0.0}, True, []),
    "e08": ({"oldbalanceOrg": -1.0}, False, ["rule_balances"]),
    "e09": ({"newbalanceOrig": -1.0}, False, ["rule_balances"]),
    "e10": ({"oldbalanceDest": -1.0}, False, ["rule_balances"]),
    "e11": ({"newbalanceDest": -1.0}, False, ["rule_balances"]),
    "e12": ({"oldbalanceDest": None}, False, ["rule_balances"]),
    "e13": ({"amount": -1.0}, False, ["rule_amount"]),
    "e14": ({"amount": None}, False, ["rule_amount"]),
    "e15": ({"amount": NAN}, True, []),
    "e16": ({"isFraud": 2}, False, ["rule_fraud_flags"]),
    "e17": ({"isFlaggedFraud": -1}, False, ["rule_fraud_flags"]),
    "e18": ({"isFraud": None}, False, ["rule_fraud_flags"]),
    "e19": ({"isFlaggedFraud": 1}, True, []),
    "e20": ({"amount": 0.0, "newbalanceOrig": 100.0}, True, []),
    "e21": ({"newbalanceOrig": 100.0}, False, ["rule_balance_moved"]),
    "e22": ({"oldbalanceOrg": 0.0, "newbalanceOrig": 0.0, "isFraud": 1}, False, ["rule_balance_moved"]),
    "e23": ({"newbalanceOrig": 500.0}, True, []),
    "e24": ({"type": None}, True, []),
    "e25": ({"step": None}, True, []),
    "e26": ({"nameDest": " M1"}, True, []),
    "e27": ({"oldbalanceOrg": -0.0}, True, []),
}


def row(changes: dict) -> tuple:
    values = dict(BASE, **changes)
    return tuple(values[c] for c in TRANSACTION_COLUMNS)
