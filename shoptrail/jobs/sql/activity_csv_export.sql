SELECT *
FROM activity_history AS exported(
    USER_ID, SHOPPING_ID, TRANSACTION_DATE, TRANSACTION_TIME, LOG_TYPE, INTG_ID, ITEM_CODE, ITEM_NAME,
    CAT1, CAT2, CAT3, CAT4, INTG_CAT1, INTG_CAT2, INTG_CAT3, INTG_CAT4)
