"""Procurement analytics on Spark.

Loads supplier invoice XML, monthly purchase-order CSV files, a ZIP gazetteer,
supplier records and weather series; reconciles invoices against purchase
orders; and attaches the high temperature at the weather station nearest each
supplier. Every operator is a DataFrame transformation planned by Catalyst.
"""
