"""Models fitted to the billing history: denials, payments, delays, diagnoses, clients, cash."""
