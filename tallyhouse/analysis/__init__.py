"""Analyses of cleaned invoice lines: trends, products, invoices, customers, cancellations and market baskets."""
