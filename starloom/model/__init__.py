"""Declarative model of the sales warehouse: tables, validation rules and dimensions."""
