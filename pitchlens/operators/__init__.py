"""Reusable DataFrame operators shared by the jobs in `pitchlens.plans`."""
