"""Procurement and company-registry lake on Spark.

Turns staged public-procurement exports (tenders, purchase orders, bidders)
and the company tax registry into typed silver tables, a gold star schema
and refined supplier views, with audits of raw files and data quality.
"""
