"""DataFrame-to-DataFrame operators of the retail and CRM flows."""
