WITH rounded AS (
    SELECT model_name, round(COLUMNS(* EXCLUDE (model_name))::DECIMAL(18, 13), 4)::DOUBLE
    FROM (
        SELECT model_name, accuracy, "precision", recall, f1, roc_auc
        FROM per_class_report JOIN exact_roc_auc USING (model_name)
        WHERE class_name = 'Churned'
    )
)
SELECT *, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name)::INT AS place FROM rounded
