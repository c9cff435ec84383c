-- Operator records narrowed to key, badge and label.
SELECT UserKey, LogonID, UserReportLabel FROM dim_user
