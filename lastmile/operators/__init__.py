"""Views, metrics, reports, data-quality rules, workflows, audit-log analytics and the outbox."""
