"""Track policy earnings, refunds and renewals across annual terms."""
