"""Code values of the subscription tables, named once."""

# subscription_messages.type
BILLING = 2
CONTENT = 1
# subscription_messages.status
SUCCESSFUL = 1
QUEUED = (2, 3)
FAILED = 5
NOT_AN_ATTEMPT = 6
MESSAGE_STATUSES = (1, 2, 3, 5, 6)
# subscriptions.status and subscription_status_changes.status_to
PENDING = 1
ACTIVE = 6
UNSUBSCRIBED = 10
CLOSED_BY_CARRIER = 99
SUBSCRIPTION_STATUSES = (1, 6, 10, 99)
# A move to either of these is an unsubscribe; only 10 ends a subscription's
# "current" standing in the lifetime report.
UNSUBSCRIBE_CODES = (10, 99)
# postback_history.skimmed
POSTBACK_SENT = 0
POSTBACK_DECLINED = 1
# message_services.type values that appear in service reports, matched exactly
REPORTABLE_TYPES = ("OptIn", "Interval", "UKAlert", "Scheduled")
