SELECT * FROM notice_outcomes
